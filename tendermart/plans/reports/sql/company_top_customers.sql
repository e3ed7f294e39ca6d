SELECT provider_stir,
    row_number() OVER (PARTITION BY provider_stir ORDER BY count(*) DESC, customer_name NULLS LAST)::INT
        AS place,
    customer_name, count(*) AS tenders, sum(deal_cost)::DECIMAL(28, 2) AS volume
FROM tender_results WHERE provider_stir IS NOT NULL GROUP BY provider_stir, customer_name
QUALIFY place <= 10
