-- uses: _listing_records
WITH texts AS (
    SELECT page_id, record_no, trim(record ->> 'inn') AS stir, record ->> 'sumbal' AS score_text,
        CASE WHEN json_exists(record, 'name') THEN record ->> 'name' ELSE '' END AS raw_name,
        CASE WHEN json_exists(record, 'rating') THEN record ->> 'rating' ELSE '' END AS rating_letter,
        CASE WHEN json_exists(record, 'viloyat_name') THEN record ->> 'viloyat_name' ELSE '' END AS region
    FROM _listing_records
), typed AS (
    SELECT *, try_cast(score_text AS DECIMAL(6, 2)) AS rating_score,
    CASE WHEN raw_name IS NOT NULL THEN upper(trim(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(regexp_replace(raw_name, '[«»"'']', '', 'g'), '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: upper(word) NOT IN ('OOO', 'MCHJ', 'МЧЖ', 'ООО', 'ОАО', 'АО', 'АЖ', 'AJ', 'QK',
            'QMJ', 'ХК', 'XK', 'GMBH', 'LLC', 'ЯТТ', 'YATT', 'ЧП', 'XP')
    ) || [''], ''), '[\s\pZ\x0b\x85]+', ' ', 'g'))) END AS canonical_name
    FROM texts
)
SELECT page_id, record_no, stir, raw_name, canonical_name, rating_letter, rating_score, region,
    CASE
        WHEN stir IS NULL THEN 'failed'
        WHEN length(stir) NOT BETWEEN 1 AND 9 THEN 'ignored'
        WHEN raw_name IS NULL OR (score_text IS NOT NULL AND rating_score IS NULL)
            OR length(canonical_name) > 500 OR length(region) > 100 OR length(rating_letter) > 5
            THEN 'failed'
        ELSE 'ok'
    END AS outcome
FROM typed
