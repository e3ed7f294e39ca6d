SELECT provider_name AS raw_name,
    upper(trim(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(regexp_replace(provider_name, '[«»"'']', '', 'g'), '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: upper(word) NOT IN ('OOO', 'MCHJ', 'МЧЖ', 'ООО', 'ОАО', 'АО', 'АЖ', 'AJ', 'QK',
            'QMJ', 'ХК', 'XK', 'GMBH', 'LLC', 'ЯТТ', 'YATT', 'ЧП', 'XP')
    ) || [''], ''), '[\s\pZ\x0b\x85]+', ' ', 'g'))) AS canonical_name,
    count(*) AS deals
FROM tender_results WHERE provider_name IS NOT NULL GROUP BY provider_name
