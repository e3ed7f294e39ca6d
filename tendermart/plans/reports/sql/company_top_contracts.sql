-- uses: _deals
SELECT provider_stir,
    row_number() OVER (PARTITION BY provider_stir ORDER BY deal_cost DESC NULLS FIRST, deal_id)::INT
        AS place,
    deal_id, deal_date, customer_name, deal_description, start_cost, deal_cost,
    round(discount_or_zero, 2)::DOUBLE AS discount_pct, participants_count
FROM _deals WHERE provider_stir IS NOT NULL
QUALIFY place <= 10
