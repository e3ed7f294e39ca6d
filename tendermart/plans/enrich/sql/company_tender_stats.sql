-- uses: _deals
SELECT stir, count(deal_id) AS total_wins,
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS total_contract_value,
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100 AS avg_discount_pct,
    min(deal_date) AS first_tender_date, max(deal_date) AS last_tender_date
FROM companies LEFT JOIN _deals ON stir = provider_stir AND recent
GROUP BY stir
