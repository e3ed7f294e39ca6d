-- uses: _sent_indicators
SELECT response_id, indicator_no, stir, rating_date,
    coalesce((SELECT arg_min(c.code, category_id) FROM rating_categories c
        WHERE c.agency_key = i.agency_key), 'competitiveness') AS category_code,
    coalesce(nullif(sent ->> 'key', ''), left(replace(trim(lower(indicator_name)), ' ', '_'), 100))
        AS code,
    indicator_name,
    CASE WHEN json_exists(sent, 'masul_ru') THEN sent ->> 'masul_ru' ELSE '' END AS source_agency,
    CASE WHEN json_exists(sent, 'qiymat') THEN sent ->> 'qiymat' ELSE '' END AS raw_value,
    try_cast(sent ->> 'ball' AS DECIMAL(6, 2)) AS earned_points,
    try_cast(sent ->> 'max_ball' AS DECIMAL(6, 2)) AS max_points
FROM _sent_indicators i
