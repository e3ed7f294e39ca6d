-- uses: _deals, _contractors, _capital_regions
SELECT row_number() OVER (ORDER BY count(*) DESC, stir)::INT AS place, stir, canonical_name,
    rating_letter, rating_score, count(*) AS wins, round(sum(deal_cost))::BIGINT AS volume,
    employee_count,
    round(trunc(sum(discount_or_zero) * 1000)::HUGEINT // count(discount_or_zero) / 10) / 100 AS avg_discount
FROM _deals JOIN _capital_regions USING (region) JOIN _contractors ON stir = provider_stir
GROUP BY stir, canonical_name, rating_letter, rating_score, employee_count
QUALIFY place <= 15
