-- uses: _rating_sheets
WITH versions AS (
    SELECT company_stir, rating_date, NULL::BIGINT AS response_id, categories_json, indicators_json,
        scraped_at, 0 AS turn
    FROM rating_snapshots
    UNION ALL
    SELECT stir, rating_date, response_id, coalesce((document -> '$.data.ballar')::VARCHAR, '{}'),
        (document -> 'data')::VARCHAR, fetched_at, turn
    FROM _rating_sheets WHERE usable AND known
)
SELECT * EXCLUDE (turn),
    CASE
        WHEN turn = 0 THEN 'untouched'
        WHEN first_value(turn) OVER history = 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
WINDOW history AS (PARTITION BY company_stir, rating_date ORDER BY turn)
QUALIFY lead(turn) OVER history IS NULL
