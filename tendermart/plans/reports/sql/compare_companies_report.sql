-- uses: _deals, _indicators, common_customers
WITH asked(stir) AS (
    VALUES ('900000001'), ('900000002'), ('900000003')
), theirs AS (
    FROM _deals JOIN asked ON stir = provider_stir
), cells(section, sort_key, label, stir, amount, if_none) AS (
    SELECT 'summary', unnest([1, 2, 3, 4, 5]),
        unnest(['total_wins', 'total_contract_value', 'rating_score', 'employee_count', 'specialist_count']),
        stir,
        unnest([coalesce(wins, 0), coalesce(volume, 0), rating_score, employee_count, specialist_count]),
        NULL
    FROM asked
    LEFT JOIN companies USING (stir)
    LEFT JOIN (
        SELECT stir, count(*) AS wins, sum(deal_cost) AS volume FROM theirs WHERE recent GROUP BY stir
    ) USING (stir)
    UNION ALL
    SELECT 'rating', display_order, category_code, stir, earned_points, NULL
    FROM _indicators JOIN asked ON stir = company_stir
    UNION ALL SELECT 'monthly_tenders', 0, deal_month, stir, 1, 0 FROM theirs WHERE recent
    UNION ALL SELECT 'monthly_volume', 0, deal_month, stir, deal_cost, 0 FROM theirs WHERE recent
    UNION ALL
    SELECT 'common_customers', place, c.customer_name, stir, 1, 0
    FROM theirs t JOIN common_customers c ON t.customer_name IS NOT DISTINCT FROM c.customer_name
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sort_key, label)::INT AS place, label,
    coalesce(sum(amount) FILTER (stir = '900000001'), if_none)::DECIMAL(28, 2) AS value_1,
    coalesce(sum(amount) FILTER (stir = '900000002'), if_none)::DECIMAL(28, 2) AS value_2,
    coalesce(sum(amount) FILTER (stir = '900000003'), if_none)::DECIMAL(28, 2) AS value_3
FROM cells GROUP BY section, sort_key, label, if_none
