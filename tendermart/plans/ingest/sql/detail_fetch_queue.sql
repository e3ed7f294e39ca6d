-- uses: _standings
SELECT row_number() OVER (
        ORDER BY total_wins = 0, CASE WHEN total_wins > 0 THEN total_wins ELSE rating_score END DESC, stir
    )::INT AS place,
    stir, (total_wins = 0)::INT AS priority, total_wins, rating_score
FROM _standings
WHERE rating_score IS NOT NULL AND stir NOT IN (SELECT company_stir FROM company_ratings)
QUALIFY place <= 200
