-- uses: _standings
SELECT term, row_number() OVER (PARTITION BY term ORDER BY total_wins DESC, stir)::INT AS place, stir,
    canonical_name, company_type, total_wins, total_contract_value, rating_letter
FROM (VALUES ('granit'), ('ГРАНИТ'), ('ko''prik'), ('n_r%usta')) terms(term)
JOIN _standings ON len(list_filter(
    list_concat([canonical_name], raw_names), lambda name: lower(name) LIKE '%' || lower(term) || '%'
)) > 0
QUALIFY place <= 10
