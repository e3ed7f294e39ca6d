-- uses: _listing_records, parse_listing_records
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, page_id, record_no) AS turn
    FROM parse_listing_records JOIN _listing_records USING (page_id, record_no)
    WHERE outcome = 'ok'
), listed AS (
    SELECT stir, first(canonical_name ORDER BY length(canonical_name) DESC, turn) AS longest,
        list(raw_name ORDER BY turn) AS names, arg_max(region, turn) AS region,
        arg_max(rating_letter, turn) AS rating_letter, arg_max(rating_score, turn) AS rating_score,
        max(fetched_at) AS fetched_at
    FROM records GROUP BY stir
)
SELECT stir,
    CASE WHEN c.stir IS NULL OR length(longest) > length(canonical_name) THEN longest
        ELSE canonical_name END AS canonical_name,
    CASE WHEN c.stir IS NULL OR c.raw_names IS NOT NULL THEN list_concat(c.raw_names, list_filter(
        names, lambda n, i: list_position(names, n) = i AND list_position(c.raw_names, n) IS NULL
    )) END AS raw_names,
    coalesce(l.region, c.region) AS region,
    coalesce(l.rating_letter, c.rating_letter) AS rating_letter,
    coalesce(l.rating_score, c.rating_score) AS rating_score,
    coalesce(fetched_at, rating_fetched_at) AS rating_fetched_at,
    CASE WHEN l.stir IS NULL THEN source WHEN source = 'tender' THEN 'both'
        ELSE coalesce(source, 'rating') END AS source,
    CASE WHEN c.stir IS NULL THEN 'inserted' WHEN l.stir IS NULL THEN 'untouched'
        ELSE 'updated' END AS outcome
FROM companies c FULL JOIN listed l USING (stir)
