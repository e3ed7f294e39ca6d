-- uses: _indicators
SELECT company_stir AS stir, canonical_name, category_code, category_name, display_order,
    count(*) AS ratings, sum(earned_points)::DECIMAL(16, 2) AS earned,
    sum(max_points)::DECIMAL(16, 2) AS possible
FROM _indicators LEFT JOIN companies c ON c.stir = company_stir
WHERE company_stir IN ('900000001', '900000002', '900000003')
GROUP BY ALL
