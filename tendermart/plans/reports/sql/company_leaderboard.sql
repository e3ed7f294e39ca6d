-- uses: _standings
SELECT stir, canonical_name, region, rating_letter, rating_score, total_wins, total_contract_value,
    avg_discount_pct, employee_count, specialist_count,
    rank() OVER (ORDER BY total_wins DESC) AS rank_by_wins,
    rank() OVER (ORDER BY total_contract_value DESC) AS rank_by_volume,
    rank() OVER (ORDER BY rating_score DESC NULLS LAST) AS rank_by_rating
FROM _standings WHERE total_wins > 0
