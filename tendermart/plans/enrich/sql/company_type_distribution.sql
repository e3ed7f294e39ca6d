-- uses: classify_companies, company_tender_stats
SELECT row_number() OVER (ORDER BY count(*) DESC, company_type NULLS LAST)::INT AS place,
    company_type, count(*) AS company_count, count(*) FILTER (total_wins > 0) AS with_wins,
    count(*) FILTER (changed) AS reclassified
FROM classify_companies JOIN company_tender_stats USING (stir)
GROUP BY company_type
