-- uses: _standings
SELECT row_number() OVER (ORDER BY mention)::INT AS place, stir, mention = 1 AS is_focus,
    canonical_name, region, rating_letter, rating_score, total_wins,
    round(total_contract_value)::BIGINT AS volume, avg_discount_pct, employee_count, specialist_count
FROM (VALUES ('900000002', 1), ('900000003', 2), ('900000001', 3)) asked(stir, mention)
JOIN _standings USING (stir)
