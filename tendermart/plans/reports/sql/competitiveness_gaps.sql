-- uses: _indicators
SELECT company_stir,
    row_number() OVER (
        PARTITION BY company_stir ORDER BY potential DESC, criterion_code, rating_date
    )::INT AS place,
    criterion_code, rating_date, left(indicator_name, 80) AS indicator_name, raw_value,
    earned_points, max_points, potential, potential > 1 AS is_major,
    CASE WHEN potential >= 2 THEN 'high' WHEN potential >= 1 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT *, (max_points - coalesce(earned_points, 0))::DECIMAL(7, 2) AS potential FROM _indicators)
WHERE category_code = 'competitiveness' AND max_points > 0
QUALIFY place <= 10
