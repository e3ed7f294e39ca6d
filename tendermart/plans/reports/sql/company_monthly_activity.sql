-- uses: _deals
SELECT stir, deal_month, canonical_name, count(*) AS tenders,
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume
FROM _deals JOIN companies ON stir = provider_stir WHERE recent GROUP BY ALL
