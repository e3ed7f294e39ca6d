-- The non-empty standard forms of all names that each company has had.
SELECT DISTINCT stir,
    upper(trim(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(regexp_replace(name, '[«»"'']', '', 'g'), '[\pL\pN_]+|[^\pL\pN_]+'),
        lambda word: upper(word) NOT IN ('OOO', 'MCHJ', 'МЧЖ', 'ООО', 'ОАО', 'АО', 'АЖ', 'AJ', 'QK',
            'QMJ', 'ХК', 'XK', 'GMBH', 'LLC', 'ЯТТ', 'YATT', 'ЧП', 'XP')
    ) || [''], ''), '[\s\pZ\x0b\x85]+', ' ', 'g'))) AS alias
FROM (SELECT stir, unnest(list_concat([canonical_name], raw_names)) AS name FROM companies)
WHERE alias != ''
