-- uses: _sightings, _registered_criteria
WITH versions AS (
    SELECT company_stir, code, rating_date, raw_value, earned_points, r.max_points, 0 AS turn
    FROM company_ratings r JOIN rating_criteria USING (criterion_id)
    UNION ALL
    SELECT stir, code, rating_date, raw_value, earned_points, max_points, turn FROM _sightings
)
SELECT company_stir, code, rating_date, category_code, raw_value, earned_points, v.max_points,
    CASE
        WHEN turn = 0 THEN 'untouched'
        WHEN first_value(turn) OVER history = 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions v JOIN _registered_criteria USING (code)
WINDOW history AS (PARTITION BY company_stir, code, rating_date ORDER BY turn)
QUALIFY lead(turn) OVER history IS NULL
