SELECT row_number() OVER (ORDER BY count(*) DESC, customer_name NULLS LAST)::INT AS place,
    customer_name, count(DISTINCT provider_stir) AS company_count, count(*) AS tenders,
    coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume
FROM tender_results WHERE provider_stir IN ('900000001', '900000002', '900000003')
GROUP BY customer_name HAVING company_count >= 2
QUALIFY place <= 20
