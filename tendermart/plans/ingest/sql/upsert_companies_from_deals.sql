-- uses: _judged_deals
WITH named AS (
    SELECT *, upper(trim(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(regexp_replace(provider_name, '[«»"'']', '', 'g'), '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: upper(word) NOT IN ('OOO', 'MCHJ', 'МЧЖ', 'ООО', 'ОАО', 'АО', 'АЖ', 'AJ', 'QK',
            'QMJ', 'ХК', 'XK', 'GMBH', 'LLC', 'ЯТТ', 'YATT', 'ЧП', 'XP')
    ) || [''], ''), '[\s\pZ\x0b\x85]+', ' ', 'g'))) AS cleaned
    FROM _judged_deals
    WHERE accepted AND problem IS DISTINCT FROM 'no_id' AND provider_stir IS NOT NULL
), winners AS (
    SELECT provider_stir AS stir, arg_min(cleaned, turn) AS cleaned, arg_min(region, turn) AS region,
        list(provider_name ORDER BY turn) AS names
    FROM named WHERE length(cleaned) <= 500 GROUP BY provider_stir
)
SELECT stir, coalesce(c.canonical_name, cleaned) AS canonical_name,
    CASE WHEN c.stir IS NULL OR c.raw_names IS NOT NULL THEN list_concat(c.raw_names, list_filter(
        names, lambda n, i: list_position(names, n) = i AND list_position(c.raw_names, n) IS NULL
    )) END AS raw_names,
    coalesce(c.region, w.region) AS region,
    CASE WHEN c.stir IS NULL THEN 'unknown' ELSE company_type END AS company_type,
    CASE WHEN c.stir IS NULL THEN 'tender' ELSE source END AS source,
    c.stir IS NULL AS is_new
FROM companies c FULL JOIN winners w USING (stir)
