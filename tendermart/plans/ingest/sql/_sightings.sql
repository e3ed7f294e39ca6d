-- The indicators of known companies, numbered in feed order.
-- uses: _rating_sheets, flatten_rating_indicators
SELECT i.*, row_number() OVER (ORDER BY s.turn, indicator_no) AS turn
FROM flatten_rating_indicators i JOIN _rating_sheets s USING (response_id)
WHERE known
