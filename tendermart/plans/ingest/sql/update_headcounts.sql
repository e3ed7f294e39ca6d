-- uses: _sent_indicators
WITH figures AS (
    SELECT stir, turn, sent ->> 'key' AS indicator,
        arg_max(trunc(try_cast(sent ->> 'qiymat' AS DOUBLE)), indicator_no) AS figure
    FROM _sent_indicators WHERE isfinite(try_cast(sent ->> 'qiymat' AS DOUBLE)) GROUP BY ALL
), counts AS (
    SELECT stir,
        arg_max(figure, turn) FILTER (indicator = 'mehnat_total_workers')::INT AS workers,
        arg_max(figure, turn) FILTER (indicator = 'mehnat_engineers')::INT AS engineers
    FROM figures WHERE figure BETWEEN 1 AND 2147483647 GROUP BY stir
)
SELECT stir, coalesce(workers, c.employee_count) AS employee_count,
    coalesce(engineers, c.specialist_count) AS specialist_count,
    coalesce(workers, c.employee_count) IS DISTINCT FROM c.employee_count
        OR coalesce(engineers, c.specialist_count) IS DISTINCT FROM c.specialist_count AS changed
FROM companies c LEFT JOIN counts USING (stir)
