-- uses: _judged_deals
WITH versions AS (
    SELECT *, 0 AS turn FROM tender_results
    UNION ALL BY NAME
    SELECT * FROM _judged_deals WHERE kept
), fields AS (
    SELECT page_id, record_no, deal_id, fetched_at, turn, unnest(map_entries(MAP {
        'start_cost': start_cost::VARCHAR, 'deal_cost': deal_cost::VARCHAR,
        'customer_name': customer_name, 'provider_stir': provider_stir,
        'provider_name': provider_name, 'deal_date': deal_date::VARCHAR,
        'deal_description': deal_description,
        'participants_count': participants_count::VARCHAR, 'region': region
    }), recursive := true)
    FROM versions
)
SELECT page_id, record_no, key AS field_name, deal_id, fetched_at,
    CASE WHEN key = 'provider_stir' THEN first_value(value) OVER history
        ELSE lag(value) OVER history END AS old_value,
    value AS new_value, key <> 'provider_stir' AS applied
FROM fields
WINDOW history AS (PARTITION BY deal_id, key ORDER BY turn)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
