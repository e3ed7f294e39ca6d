-- uses: _deal_documents
SELECT * FROM (
    SELECT page_id, run_id, page_no, fetched_at,
        generate_subscripts(document -> '$[*]', 1)::INT AS record_no,
        unnest(document -> '$[*]') AS record
    FROM _deal_documents
    WHERE json_type(document) = 'ARRAY'
)
WHERE json_type(record) = 'OBJECT'
