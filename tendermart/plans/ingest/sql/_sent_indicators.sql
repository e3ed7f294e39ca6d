-- The named indicators of usable sheets, still as JSON, numbered in document order.
-- uses: _rating_sheets
WITH agencies AS (
    SELECT response_id, stir, rating_date, turn, known,
        unnest(json_keys(document, '$.data.ballar')) AS agency_key,
        generate_subscripts(json_keys(document, '$.data.ballar'), 1) AS agency_no,
        unnest(document -> '$.data.ballar.*') AS agency
    FROM _rating_sheets WHERE usable
), indicators AS (
    SELECT * EXCLUDE (agency), unnest(agency -> '$.data[*]') AS sent,
        generate_subscripts(agency -> '$.data[*]', 1) AS sent_no
    FROM agencies
)
SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY agency_no, sent_no)::INT AS indicator_no
FROM (
    SELECT *, coalesce(nullif(sent ->> 'nomi_ru', ''), nullif(sent ->> 'nomi_uz', ''),
        nullif(sent ->> 'nomi', '')) AS indicator_name
    FROM indicators
)
WHERE indicator_name IS NOT NULL
