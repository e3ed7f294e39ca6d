-- uses: _listing_documents
SELECT * FROM (
    SELECT page_id, run_id, fetched_at,
        generate_subscripts(document -> '$.data.data[*]', 1)::INT AS record_no,
        unnest(document -> '$.data.data[*]') AS record
    FROM _listing_documents
    WHERE json_type(document, '$.data.data') = 'ARRAY'
)
WHERE json_type(record) = 'OBJECT'
