-- Every item is judged with all keywords, and again without each one that hits it.
-- uses: parse_deal_records, filter_construction_deals, classify_companies
WITH keywords AS (
    SELECT DISTINCT list_name, keyword FROM keyword_lists
    WHERE list_name IN (
        'construction', 'non_construction', 'laboratory', 'assessor', 'consultant', 'other')
), deal_hits AS (
    SELECT list_name, keyword, accepted, coalesce(list(list_name) OVER (
        PARTITION BY page_id, record_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), []) AS rest
    FROM parse_deal_records
    JOIN filter_construction_deals USING (page_id, record_no)
    JOIN keywords ON list_name LIKE '%construction' AND (
        contains(lower(deal_description), lower(keyword))
        OR list_name = 'construction'
            AND contains(lower(customer_name || ' ' || provider_name), lower(keyword)))
), company_hits AS (
    SELECT list_name, keyword, previous_type, classified.company_type, rating_score,
        coalesce(list(list_name) OVER (
            PARTITION BY stir
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ), []) AS rest
    FROM companies
    JOIN classify_companies AS classified USING (stir)
    JOIN keywords ON list_name NOT LIKE '%construction' AND len(list_filter(
        list_concat([canonical_name], raw_names), lambda n: contains(lower(n), lower(keyword)))) > 0
), effects AS (
    SELECT list_name, keyword, rest,
        accepted <> ('construction' IN rest AND 'non_construction' NOT IN rest) AS differs
    FROM deal_hits
    UNION ALL
    SELECT list_name, keyword, rest, company_type IS DISTINCT FROM CASE
        WHEN previous_type IS NULL THEN NULL
        WHEN 'consultant' IN rest THEN 'consultant'
        WHEN 'assessor' IN rest THEN 'assessor'
        WHEN 'laboratory' IN rest THEN 'laboratory'
        WHEN previous_type IN ('laboratory', 'assessor', 'consultant', 'other') THEN previous_type
        WHEN 'other' IN rest THEN 'other'
        WHEN rating_score IS NOT NULL THEN 'contractor'
        ELSE previous_type
    END
    FROM company_hits
)
SELECT list_name, keyword, count(rest) AS hits,
    count(*) FILTER (list_name NOT IN rest) AS sole_hits, count(*) FILTER (differs) AS decisive
FROM keywords LEFT JOIN effects USING (list_name, keyword)
GROUP BY list_name, keyword
