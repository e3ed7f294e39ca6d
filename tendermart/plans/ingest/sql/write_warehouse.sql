-- uses: _deals
SELECT 'tender_results' AS table_name, coalesce(deal_month, 'none') AS deal_month,
    count(*) AS row_count, sum(round(discount_or_zero, 2))::DECIMAL(28, 2) AS discount_sum
FROM _deals GROUP BY ALL
UNION ALL SELECT 'companies', 'all', count(*), NULL FROM companies
UNION ALL SELECT 'company_ratings', 'all', count(*), NULL FROM company_ratings
UNION ALL SELECT 'rating_snapshots', 'all', count(*), NULL FROM rating_snapshots
UNION ALL SELECT 'rating_criteria', 'all', count(*), NULL FROM rating_criteria
UNION ALL SELECT 'rating_categories', 'all', count(*) + 6 - count(DISTINCT code) FILTER (code IN (
        'qualified_specialists', 'financial_performance', 'quality_of_work', 'work_experience',
        'technical_base', 'competitiveness')), NULL FROM rating_categories
UNION ALL SELECT 'scrape_logs', 'all', count(*), NULL FROM scrape_logs
