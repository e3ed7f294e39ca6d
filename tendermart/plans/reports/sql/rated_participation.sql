-- uses: _standings
SELECT row_number() OVER (ORDER BY min(rating_score) DESC NULLS FIRST, rating_letter)::INT AS place,
    rating_letter, count(*) AS company_count, count(*) FILTER (total_wins > 0) AS with_wins
FROM _standings WHERE rating_letter IN ('A', 'BBB', 'BB', 'B', 'CCC', 'CC') GROUP BY rating_letter
