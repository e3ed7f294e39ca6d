-- uses: _deals
SELECT deal_id, deal_date, provider_stir, provider_name, canonical_name, rating_letter, customer_name,
    start_cost, deal_cost, round(discount_or_zero, 2)::DOUBLE AS discount_pct, participants_count,
    deal_description, d.region
FROM _deals d LEFT JOIN companies ON stir = provider_stir
WHERE recent
