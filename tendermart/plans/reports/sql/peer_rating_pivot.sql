-- uses: _indicators
WITH compared AS (
    SELECT stir, canonical_name FROM companies WHERE stir IN ('900000002', '900000001', '900000003')
)
SELECT category_code, category_name,
    sum(coalesce(earned_points, 0)) FILTER (shown.stir = '900000002')::DECIMAL(16, 2) AS focus_points,
    sum(coalesce(earned_points, 0)) FILTER (shown.stir = '900000001')::DECIMAL(16, 2) AS peer_1_points,
    sum(coalesce(earned_points, 0)) FILTER (shown.stir = '900000003')::DECIMAL(16, 2) AS peer_2_points
FROM _indicators JOIN compared rated ON rated.stir = company_stir JOIN compared shown USING (canonical_name)
GROUP BY category_code, category_name
