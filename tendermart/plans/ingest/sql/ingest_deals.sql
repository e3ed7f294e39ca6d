-- uses: _judged_deals
WITH versions AS (
    SELECT *, 0 AS turn FROM tender_results
    UNION ALL BY NAME
    SELECT *, fetched_at AS scraped_at FROM _judged_deals WHERE kept
)
SELECT deal_id, start_cost, deal_cost, customer_name,
    first_value(provider_stir) OVER history AS provider_stir,
    provider_name, deal_date, deal_description, participants_count, region,
    first_value(scraped_at) OVER history AS scraped_at,
    CASE
        WHEN turn = 0 THEN 'untouched'
        WHEN first_value(turn) OVER history = 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM versions
WINDOW history AS (PARTITION BY deal_id ORDER BY turn)
QUALIFY lead(turn) OVER history IS NULL
