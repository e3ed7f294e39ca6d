WITH points AS (
    SELECT company_stir, rating_date, criterion_id, coalesce(earned_points, 0) AS points
    FROM company_ratings
), steps AS (
    SELECT *, lag(rating_date) OVER (PARTITION BY company_stir ORDER BY rating_date) AS previous_date
    FROM (SELECT DISTINCT company_stir, rating_date FROM points)
), compared AS (
    SELECT s.*, criterion_id,
        sum(points) FILTER (p.rating_date = s.rating_date) AS now,
        sum(points) FILTER (p.rating_date = previous_date) AS earlier
    FROM steps s
    JOIN points p ON p.company_stir = s.company_stir AND p.rating_date IN (s.rating_date, previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT company_stir, rating_date, previous_date, sum(now)::DECIMAL(16, 2) AS earned,
    sum(earlier)::DECIMAL(16, 2) AS previous_earned,
    (earned - previous_earned)::DECIMAL(16, 2) AS points_change,
    count(*) FILTER (now > earlier) AS improved, count(*) FILTER (now < earlier) AS worsened,
    count(*) FILTER (earlier IS NULL) AS added, count(*) FILTER (now IS NULL) AS dropped
FROM compared GROUP BY company_stir, rating_date, previous_date
