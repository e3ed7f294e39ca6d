-- uses: _rating_sheets, flatten_rating_indicators
WITH counted AS (
    SELECT response_id, count(*) AS indicators FROM flatten_rating_indicators GROUP BY response_id
)
SELECT stir, count(*) AS sheets, coalesce(sum(indicators), 0)::BIGINT AS indicators,
    min(fetched_at) AS waiting_since
FROM _rating_sheets LEFT JOIN counted USING (response_id)
WHERE usable AND stir NOT IN (SELECT stir FROM companies)
GROUP BY stir
