-- uses: _indicators
SELECT company_stir, criterion_code, rating_date,
    row_number() OVER (
        PARTITION BY company_stir
        ORDER BY display_order, max_points DESC NULLS LAST, criterion_code, rating_date
    )::INT AS place,
    category_code, indicator_name, raw_value, earned_points, max_points
FROM _indicators
