-- The ratings with a known criterion and category.
SELECT r.*, k.code AS criterion_code, k.name_uz AS indicator_name, c.code AS category_code,
    c.name_ru AS category_name, display_order
FROM company_ratings r
JOIN rating_criteria k USING (criterion_id)
JOIN rating_categories c USING (category_id)
