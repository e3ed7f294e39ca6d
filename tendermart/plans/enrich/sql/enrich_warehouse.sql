-- uses: classify_companies, fill_tender_regions, _standings
WITH active AS (
    SELECT provider_stir AS stir, list_sort(list_distinct(list(f.region))) AS regions
    FROM tender_results JOIN fill_tender_regions f USING (deal_id) GROUP BY provider_stir
)
SELECT stir, c.company_type, coalesce(canonical, region) AS region, total_wins, total_contract_value,
    avg_discount_pct, first_tender_date, last_tender_date, coalesce(regions, []) AS active_regions,
    CASE WHEN total_wins > 0 AND rating_fetched_at IS NOT NULL AND source IS NOT NULL THEN 'both'
        ELSE source END AS source
FROM _standings
JOIN classify_companies c USING (stir)
LEFT JOIN active USING (stir)
LEFT JOIN region_spellings ON spelling = region AND kind IN ('name', 'variant')
