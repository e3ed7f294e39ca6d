-- uses: clean_company_names, _aliases
SELECT deal_id, coalesce(canonical_name, '') AS cleaned_name, count(stir) AS candidates,
    CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
    CASE WHEN candidates = 1 THEN min(stir) END AS matched_stir
FROM tender_results
LEFT JOIN clean_company_names ON raw_name = provider_name
LEFT JOIN _aliases ON alias = canonical_name
WHERE provider_stir IS NULL
GROUP BY deal_id, canonical_name
