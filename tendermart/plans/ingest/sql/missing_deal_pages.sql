-- uses: _deal_records
WITH announced AS (
    SELECT run_id, page_no, try_cast(ceil((record ->> 'total_count')::DOUBLE / 20) AS INT) AS pages
    FROM _deal_records WHERE trim(record ->> 'total_count') SIMILAR TO '[+-]?\d+'
), runs AS (
    SELECT run_id, coalesce(max(pages), max(page_no))::INT AS expected_pages
    FROM deal_pages LEFT JOIN announced USING (run_id, page_no) GROUP BY run_id
), expected AS (
    SELECT run_id, unnest(generate_series(1, expected_pages))::INT AS page_no, expected_pages FROM runs
)
SELECT e.*,
    CASE WHEN EXISTS (FROM deal_pages p WHERE p.run_id = e.run_id AND p.page_no = e.page_no)
        THEN 'unusable' ELSE 'absent' END AS reason
FROM expected e ANTI JOIN _deal_records USING (run_id, page_no)
UNION
SELECT run_id, page_no, expected_pages, 'oversized_total'
FROM announced JOIN runs USING (run_id) WHERE pages IS NULL
