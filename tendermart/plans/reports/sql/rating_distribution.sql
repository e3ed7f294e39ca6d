SELECT row_number() OVER (ORDER BY avg(rating_score) DESC NULLS FIRST, rating_letter)::INT AS place,
    rating_letter, count(*) AS company_count,
    (round(avg(rating_score * 100)) / 100)::DECIMAL(6, 2) AS avg_score,
    min(rating_score) AS min_score, max(rating_score) AS max_score,
    rating_letter SIMILAR TO 'A{1,3}|B{1,3}|C{1,3}|D{1,3}' AS on_scale
FROM companies WHERE rating_letter IS NOT NULL GROUP BY rating_letter
