-- uses: _contractors
WITH served AS (
    SELECT stir, customer_name, count(*) AS deals, count(*) OVER (PARTITION BY stir) AS customers
    FROM tender_results JOIN _contractors ON stir = provider_stir
    WHERE deal_date >= DATE '2025-03-15' AND customer_name != ''
    GROUP BY stir, customer_name
)
SELECT l.stir, r.stir AS rival_stir,
    row_number() OVER (PARTITION BY l.stir ORDER BY count(*) DESC, r.stir)::INT AS place,
    count(*) AS shared_customers, sum(r.deals)::BIGINT AS rival_tenders,
    count(*) / (l.customers + r.customers - count(*)) AS overlap
FROM served l JOIN served r USING (customer_name)
WHERE l.stir != r.stir AND l.stir IN (SELECT stir FROM _contractors ORDER BY total_wins DESC, stir LIMIT 15)
GROUP BY l.stir, r.stir, l.customers, r.customers
QUALIFY place <= 10
