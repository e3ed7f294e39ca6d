-- uses: _judged_deals
WITH versions AS (
    SELECT *, 0 AS turn FROM tender_results
    UNION ALL BY NAME
    SELECT d.* FROM _judged_deals d JOIN scrape_logs USING (run_id)
    WHERE kept AND source = 'tender' AND status != 'completed'
        AND page_no > coalesce(last_page_scraped, 0)
)
SELECT deal_id, first_value(provider_stir) OVER history AS provider_stir,
    deal_cost, deal_date, run_id, page_no,
    CASE WHEN first_value(turn) OVER history = 0 THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions
WINDOW history AS (PARTITION BY deal_id ORDER BY turn)
QUALIFY lead(turn) OVER history IS NULL AND turn > 0
