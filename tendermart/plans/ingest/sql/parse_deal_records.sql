-- uses: _deal_records
WITH texts AS (
    SELECT *,
        trim(record ->> 'deal_id') AS id_text,
        trim(coalesce(record ->> 'participants_count', '0')) AS bidders_text,
        trim(record ->> 'provider_inn') AS stir_text,
        split_part(record ->> 'deal_date', 'T', 1) AS day_text
    FROM _deal_records
), typed AS (
    SELECT page_id, record_no, id_text,
        CASE WHEN id_text SIMILAR TO '[+-]?\d+' THEN try_cast(id_text AS BIGINT) END AS deal_id,
        try_cast(coalesce(record ->> 'start_cost', '0') AS DECIMAL(18, 2)) AS start_cost,
        try_cast(coalesce(record ->> 'deal_cost', '0') AS DECIMAL(18, 2)) AS deal_cost,
        coalesce(record ->> 'customer_name', '') AS customer_name,
        CASE WHEN length(stir_text) BETWEEN 1 AND 9 THEN stir_text END AS provider_stir,
        coalesce(record ->> 'provider_name', '') AS provider_name,
        CASE WHEN day_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(day_text AS DATE) END
            AS deal_date,
        coalesce(record ->> 'category_name', '') AS deal_description,
        CASE WHEN bidders_text SIMILAR TO '[+-]?\d+' THEN try_cast(bidders_text AS INT) END
            AS participants_count
    FROM texts
)
SELECT * EXCLUDE (id_text),
    CASE
        WHEN id_text IS NULL THEN 'no_id'
        WHEN deal_id IS NULL OR participants_count IS NULL
            OR start_cost IS NULL OR deal_cost IS NULL THEN 'bad_number'
        WHEN greatest(length(customer_name), length(provider_name)) > 500 THEN 'too_long'
        WHEN start_cost > 0 AND abs(round((start_cost - deal_cost::DOUBLE) / start_cost * 100, 2)) >= 1000
            THEN 'bad_discount'
    END AS problem
FROM typed
