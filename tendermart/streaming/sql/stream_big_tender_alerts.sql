-- uses: _capital_regions
SELECT deal_id, deal_date, customer_name, deal_cost, provider_stir, rating_letter AS winner_rating,
    rating_score < (SELECT rating_score FROM companies WHERE stir = '900000002') AS below_focus
FROM tender_results JOIN _capital_regions USING (region) LEFT JOIN companies ON stir = provider_stir
WHERE deal_date >= DATE '2025-09-15' AND deal_cost > 500000000
