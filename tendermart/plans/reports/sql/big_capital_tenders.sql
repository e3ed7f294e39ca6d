-- uses: _capital_regions
SELECT row_number() OVER (ORDER BY d.deal_cost DESC, deal_id)::INT AS place, deal_id, deal_date,
    customer_name, left(deal_description, 120) AS description, round(start_cost)::BIGINT AS start_cost,
    round(d.deal_cost)::BIGINT AS deal_cost, provider_name, rating_letter AS winner_rating,
    participants_count
FROM tender_results d JOIN _capital_regions USING (region) LEFT JOIN companies ON stir = provider_stir
WHERE deal_date >= DATE '2025-09-15' AND d.deal_cost > 500000000
QUALIFY place <= 15
