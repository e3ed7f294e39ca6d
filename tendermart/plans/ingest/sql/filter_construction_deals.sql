-- uses: parse_deal_records
SELECT *, verdict IN ('by_category', 'by_party') AS accepted
FROM (
    SELECT page_id, record_no, CASE
        WHEN EXISTS (FROM keyword_lists WHERE list_name = 'non_construction'
            AND contains(lower(deal_description), lower(keyword))) THEN 'excluded'
        WHEN EXISTS (FROM keyword_lists WHERE list_name = 'construction'
            AND contains(lower(deal_description), lower(keyword))) THEN 'by_category'
        WHEN EXISTS (FROM keyword_lists WHERE list_name = 'construction'
            AND contains(lower(customer_name || ' ' || provider_name), lower(keyword)))
            THEN 'by_party'
        ELSE 'no_match'
    END AS verdict
    FROM parse_deal_records
)
