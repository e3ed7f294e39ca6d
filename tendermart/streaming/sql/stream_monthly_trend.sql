-- uses: ingest_deals
SELECT strftime(deal_date, '%Y-%m') AS deal_month, count(*) AS tenders,
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume
FROM ingest_deals WHERE deal_date >= DATE '2025-03-15' GROUP BY deal_month
