-- uses: _contractors
SELECT stir, canonical_name, region, rating_letter,
    rating_score, rank() OVER (ORDER BY rating_score DESC NULLS LAST) AS rank_rating,
    total_wins, rank() OVER (ORDER BY total_wins DESC) AS rank_wins,
    total_contract_value, rank() OVER (ORDER BY total_contract_value DESC) AS rank_volume,
    count(*) OVER () AS total_companies
FROM _contractors WHERE total_wins > 0 OR rating_score IS NOT NULL
QUALIFY rank_wins <= 10 OR stir = '900000002'
