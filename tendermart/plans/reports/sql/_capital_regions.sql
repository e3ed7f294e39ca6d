-- The stored spellings that name the capital or its province.
SELECT DISTINCT region
FROM (SELECT region FROM tender_results UNION SELECT region FROM companies)
JOIN keyword_lists ON list_name = 'capital' AND contains(lower(region), lower(keyword))
