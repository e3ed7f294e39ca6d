-- uses: _indicators
SELECT company_stir, category_code, category_name, display_order,
    sum(earned_points)::DECIMAL(16, 2) AS earned, sum(max_points)::DECIMAL(16, 2) AS possible,
    round(sum(earned_points * 100000) / nullif(sum(max_points * 100), 0)) / 10 AS pct,
    CASE WHEN possible > 0 THEN pct ELSE 0 END AS profile_pct
FROM _indicators GROUP BY company_stir, category_code, category_name, display_order
