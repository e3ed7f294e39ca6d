-- uses: _deals, _capital_regions
SELECT row_number() OVER (ORDER BY sum(deal_cost) DESC NULLS FIRST, customer_name NULLS LAST)::INT AS place,
    customer_name, count(*) AS tenders, round(sum(deal_cost))::BIGINT AS volume,
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100 AS avg_discount
FROM _deals JOIN _capital_regions USING (region) WHERE recent GROUP BY customer_name
QUALIFY place <= 10
