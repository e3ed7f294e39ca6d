-- Distinct rating responses, numbered in feed order.
SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS rating_date,
    row_number() OVER (ORDER BY fetched_at, response_id) AS turn,
    coalesce((document -> 'success')::VARCHAR = 'true' AND len(json_keys(document, '$.data')) > 0, false)
        AS usable,
    stir IN (SELECT stir FROM companies) AS known
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document
    FROM (SELECT DISTINCT * FROM rating_details)
)
