-- uses: _deal_records, _listing_records
WITH records AS (
    SELECT 'deals' AS feed, record FROM _deal_records
    UNION ALL SELECT 'listing', record FROM _listing_records
), totals AS (
    SELECT 'deals' AS feed, trim(record ->> 'total_count') AS total FROM _deal_records
    UNION ALL SELECT 'listing', trim(document ->> '$.data.total') FROM _listing_documents
), fields AS (
    SELECT feed, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT feed, field_name, count(*) AS present, count(*) FILTER (kind != 'NULL') AS non_null,
    (SELECT count(*) FROM records r WHERE r.feed = f.feed) AS records,
    (SELECT max(try_cast(total AS BIGINT)) FROM totals t
        WHERE t.feed = f.feed AND total SIMILAR TO '[+-]?\d+') AS announced_total
FROM fields f GROUP BY feed, field_name
