-- uses: _deal_documents, _deal_records
SELECT run_id, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS pages_fetched, count(*) - count(document) AS bad_pages,
    coalesce(sum(records), 0)::BIGINT AS records_found, max(page_no) AS last_page
FROM _deal_documents
LEFT JOIN (SELECT page_id, count(*) AS records FROM _deal_records GROUP BY page_id) USING (page_id)
GROUP BY run_id, hour_start
