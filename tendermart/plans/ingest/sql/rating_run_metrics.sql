-- uses: _listing_documents, parse_listing_records, _rating_sheets
SELECT 'rating_listing' AS source, run_id, count(record_no) AS records_found,
    count(*) FILTER (outcome IN ('ok', 'ignored')) AS records_inserted,
    count(*) FILTER (outcome = 'failed' OR json_type(document, '$.data.data') IS DISTINCT FROM 'ARRAY')
        AS records_failed
FROM _listing_documents LEFT JOIN parse_listing_records USING (page_id) GROUP BY run_id
UNION ALL
SELECT 'rating_detail', run_id, count(*), count(*) FILTER (usable AND known),
    count(*) FILTER (NOT (usable AND known))
FROM _rating_sheets GROUP BY run_id
