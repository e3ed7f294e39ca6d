SELECT strftime(as_of, '%Y-%m') AS as_of_month, provider_stir AS stir, count(*) AS total_wins,
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS total_contract_value,
    max(deal_date) AS last_tender_date,
    rank() OVER (PARTITION BY as_of ORDER BY count(*) DESC) AS rank_by_wins
FROM generate_series(DATE '2023-03-01', DATE '2026-02-01', INTERVAL 1 MONTH) months(as_of)
JOIN tender_results ON deal_date >= as_of - INTERVAL 11 MONTH AND deal_date < as_of + INTERVAL 1 MONTH
WHERE provider_stir IS NOT NULL
GROUP BY as_of, provider_stir
