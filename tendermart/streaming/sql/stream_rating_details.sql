-- uses: _sightings
SELECT stir AS company_stir, code, rating_date, raw_value, earned_points, max_points, response_id
FROM _sightings
QUALIFY row_number() OVER (PARTITION BY stir, code, rating_date ORDER BY turn DESC) = 1
