WITH deal_checks AS (
    SELECT 'tender_results' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (provider_stir IS NULL) AS no_provider,
        count(provider_stir) FILTER (provider_stir NOT IN (SELECT stir FROM companies)) AS unknown_provider,
        count(*) FILTER (deal_date IS NULL) AS no_date,
        count(*) FILTER (deal_date > DATE '2026-03-15') AS future_date,
        count(*) FILTER (start_cost IS NULL OR start_cost <= 0) AS no_start_cost,
        count(*) FILTER (start_cost > 0 AND deal_cost > start_cost) AS cost_above_start
    FROM tender_results
), company_checks AS (
    SELECT 'companies' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (stir NOT SIMILAR TO '[0-9]{9}') AS odd_stir,
        count(*) FILTER (canonical_name = '') AS empty_name,
        count(*) FILTER (rating_letter != '' AND rating_score IS NULL) AS letter_without_score
    FROM companies
), rating_checks AS (
    SELECT 'company_ratings' AS table_name, count(*) AS rows_checked,
        count(*) FILTER (company_stir NOT IN (SELECT stir FROM companies)) AS unknown_company,
        count(*) FILTER (criterion_id NOT IN (SELECT criterion_id FROM rating_criteria))
            AS unknown_criterion,
        count(*) FILTER (max_points IS NULL OR max_points <= 0) AS no_maximum
    FROM company_ratings
)
SELECT rule_name, table_name, rows_checked, violations FROM (
    UNPIVOT (FROM deal_checks UNION ALL BY NAME FROM company_checks UNION ALL BY NAME FROM rating_checks)
    ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule_name VALUE violations
)
