-- The criteria after loading; new ones have no id here, as any unused one will do.
-- uses: _sightings
SELECT k.code, criterion_id, c.code AS category_code, k.name_uz, k.name_ru, source_agency, max_points,
    false AS is_new
FROM rating_criteria k LEFT JOIN rating_categories c USING (category_id)
UNION ALL
SELECT code, NULL, category_code, indicator_name, indicator_name, source_agency, max_points, true
FROM _sightings ANTI JOIN rating_criteria USING (code)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY turn) = 1
