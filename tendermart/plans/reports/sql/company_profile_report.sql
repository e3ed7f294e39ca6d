-- uses: _standings, _indicators, company_top_contracts, company_monthly_activity, company_top_customers
SELECT section, place::INT AS place, label, quantity::BIGINT AS quantity, amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT stir, 'info', 1, canonical_name, total_wins, total_contract_value FROM _standings
    UNION ALL
    SELECT provider_stir, 'contracts', place, deal_id::VARCHAR, participants_count, deal_cost
    FROM company_top_contracts
    UNION ALL
    SELECT company_stir, 'categories',
        row_number() OVER (PARTITION BY company_stir ORDER BY display_order, category_code),
        category_code, count(*), sum(earned_points)
    FROM _indicators GROUP BY company_stir, display_order, category_code
    UNION ALL
    SELECT company_stir, 'indicators',
        row_number() OVER (PARTITION BY company_stir ORDER BY display_order, criterion_code, rating_date),
        criterion_code, 1, earned_points
    FROM _indicators
    UNION ALL
    SELECT stir, 'months', row_number() OVER (PARTITION BY stir ORDER BY deal_month), deal_month,
        tenders, volume
    FROM company_monthly_activity
    UNION ALL
    SELECT provider_stir, 'customers', place, customer_name, tenders, volume FROM company_top_customers
) sections(stir, section, place, label, quantity, amount)
SEMI JOIN companies USING (stir)
WHERE stir = '900000002'
