-- uses: _contractors, _capital_regions
SELECT row_number() OVER (ORDER BY total_wins DESC, stir)::INT AS place, stir, canonical_name, region,
    rating_letter, rating_score, total_wins, total_contract_value, avg_discount_pct, employee_count,
    stir = '900000002' AS is_focus, coalesce(region IN (FROM _capital_regions), false) AS in_capital
FROM _contractors WHERE total_wins > 0
QUALIFY place <= 15
