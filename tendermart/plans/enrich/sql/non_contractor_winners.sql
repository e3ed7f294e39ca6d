-- uses: classify_companies, _standings
SELECT row_number() OVER (ORDER BY total_wins DESC, stir)::INT AS place, stir, canonical_name,
    c.company_type, total_wins, total_contract_value, place <= 10 AS in_top_ten,
    total_wins > 50 AS high_impact
FROM classify_companies c JOIN _standings USING (stir)
WHERE total_wins > 0 AND c.company_type IN ('consultant', 'laboratory', 'assessor', 'other')
QUALIFY in_top_ten OR high_impact
