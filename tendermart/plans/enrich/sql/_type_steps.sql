-- Each company's type after each of the five classification rules, applied one by one.
WITH matched AS (
    SELECT *, (SELECT coalesce(list(list_name), []) FROM keyword_lists WHERE len(list_filter(
        list_concat([canonical_name], raw_names), lambda n: contains(lower(n), lower(keyword))
    )) > 0) AS lists
    FROM companies
)
SELECT stir, company_type AS t0,
    CASE WHEN t0 IS NOT NULL AND 'laboratory' IN lists THEN 'laboratory' ELSE t0 END AS t1,
    CASE WHEN t1 IS NOT NULL AND 'assessor' IN lists THEN 'assessor' ELSE t1 END AS t2,
    CASE WHEN t2 IS NOT NULL AND 'consultant' IN lists THEN 'consultant' ELSE t2 END AS t3,
    CASE WHEN 'other' IN lists AND t3 NOT IN ('laboratory', 'assessor', 'consultant')
        THEN 'other' ELSE t3 END AS t4,
    CASE WHEN rating_score IS NOT NULL AND t4 NOT IN ('laboratory', 'assessor', 'consultant', 'other')
        THEN 'contractor' ELSE t4 END AS t5
FROM matched
