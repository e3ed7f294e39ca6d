SELECT *,
    coalesce(round_even(at_or_above * 1000 / nullif(total_rated, 0), 0) / 10, 0) AS top_pct,
    coalesce(round_even((total_rated - at_or_above) * 1000 / nullif(total_rated, 0), 0) / 10, 0)
        AS percentile
FROM (
    SELECT stir, score,
        (SELECT count(rating_score) FROM companies) AS total_rated,
        (SELECT count(*) FROM companies WHERE rating_score >= score) AS at_or_above,
        (SELECT count(*) FROM companies WHERE rating_score > score) AS strictly_above
    FROM (SELECT stir, coalesce(rating_score, 0)::DECIMAL(6, 2) AS score FROM companies)
)
