-- uses: rating_breakdown
SELECT category_code, count(*) AS company_count,
    (round(avg(earned * 100)) / 100)::DECIMAL(16, 2) AS avg_earned,
    (round(avg(possible * 100)) / 100)::DECIMAL(16, 2) AS avg_possible,
    round(round(avg(earned / nullif(possible, 0) * 1000), 9)) / 10 AS avg_pct
FROM rating_breakdown
WHERE company_stir IN (SELECT stir FROM companies ORDER BY rating_score DESC NULLS LAST, stir LIMIT 50)
GROUP BY category_code
