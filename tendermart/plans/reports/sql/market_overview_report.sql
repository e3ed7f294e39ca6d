-- uses: _deals, market_summary
SELECT 'summary' AS section, 1 AS place, 'all' AS label, total_tenders AS tenders,
    (SELECT coalesce(sum(deal_cost), 0) FROM _deals WHERE recent)::DECIMAL(28, 2) AS volume,
    avg_discount, unique_winners,
    (SELECT coalesce(avg(deal_cost), 0) FROM _deals WHERE recent) AS avg_contract, avg_participants
FROM market_summary WHERE period = '12m'
UNION ALL
SELECT 'region', row_number() OVER (ORDER BY sum(deal_cost) DESC NULLS FIRST, region NULLS LAST)::INT,
    coalesce(region, 'Не определён'), count(*), coalesce(sum(deal_cost), 0)::DECIMAL(28, 2),
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100,
    NULL, NULL, NULL
FROM _deals WHERE recent GROUP BY region
UNION ALL
SELECT 'month', row_number() OVER (ORDER BY deal_month)::INT, deal_month, count(*),
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2), NULL, NULL, NULL, NULL
FROM _deals WHERE recent GROUP BY deal_month
UNION ALL
SELECT 'customer',
    row_number() OVER (ORDER BY sum(deal_cost) DESC NULLS FIRST, customer_name NULLS LAST)::INT AS place,
    customer_name, count(*), coalesce(sum(deal_cost), 0)::DECIMAL(28, 2), NULL, NULL, NULL, NULL
FROM _deals WHERE recent GROUP BY customer_name QUALIFY place <= 10
