WITH names AS (
    SELECT canonical_name AS name, count(*) AS companies,
        list_distinct(list_transform(
            range(1, length(canonical_name) - 1), lambda i: substring(canonical_name, i, 3)
        )) AS trigrams
    FROM companies WHERE length(canonical_name) >= 3 GROUP BY canonical_name
), pieces AS (
    SELECT name, companies, len(trigrams) AS size, unnest(trigrams) AS trigram FROM names
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity,
    a.companies AS companies_a, b.companies AS companies_b
FROM pieces a JOIN pieces b USING (trigram)
WHERE a.name < b.name
GROUP BY a.name, b.name, a.size, b.size, a.companies, b.companies
HAVING similarity >= 0.8
