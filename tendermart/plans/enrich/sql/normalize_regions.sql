SELECT table_name, stored_region, coalesce(canonical, stored_region) AS region,
    count(*) AS row_count, canonical IS NOT NULL AS is_known
FROM (
    SELECT 'tender_results' AS table_name, region AS stored_region FROM tender_results
    UNION ALL SELECT 'companies', region FROM companies
)
LEFT JOIN region_spellings ON spelling = stored_region AND kind IN ('name', 'variant')
WHERE stored_region IS NOT NULL
GROUP BY ALL
