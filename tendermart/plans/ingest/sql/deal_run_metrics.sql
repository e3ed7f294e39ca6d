-- uses: _deal_documents, _judged_deals
WITH records AS (
    SELECT *,
        kept AND turn = min(turn) FILTER (kept) OVER (PARTITION BY deal_id)
            AND deal_id NOT IN (SELECT deal_id FROM tender_results) AS inserts
    FROM _judged_deals
), runs AS (
    SELECT run_id, count(*) - count(document) AS bad_pages, max(page_no) AS last_page_scraped
    FROM _deal_documents GROUP BY run_id
)
SELECT run_id,
    count(turn) AS records_found,
    count(*) FILTER (inserts) AS records_inserted,
    count(*) FILTER (kept AND NOT inserts OR accepted AND problem = 'no_id') AS records_updated,
    count(*) FILTER (NOT accepted) AS records_skipped,
    count(*) FILTER (accepted AND problem != 'no_id') + bad_pages AS records_failed,
    bad_pages, last_page_scraped
FROM runs LEFT JOIN records USING (run_id)
GROUP BY run_id, bad_pages, last_page_scraped
