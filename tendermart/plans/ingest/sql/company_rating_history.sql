-- uses: _listing_records, parse_listing_records
WITH observed AS (
    SELECT stir, 0 AS turn, rating_fetched_at AS seen_at, rating_letter, rating_score
    FROM companies WHERE rating_letter IS NOT NULL OR rating_score IS NOT NULL
    UNION ALL
    SELECT stir, row_number() OVER (ORDER BY fetched_at, page_id, record_no), fetched_at,
        rating_letter, rating_score
    FROM parse_listing_records JOIN _listing_records USING (page_id, record_no) WHERE outcome = 'ok'
), states AS (
    SELECT stir, turn, seen_at, last_value(rating_letter IGNORE NULLS) OVER w AS rating_letter,
        last_value(rating_score IGNORE NULLS) OVER w AS rating_score,
        row_number() OVER w AS seen, count(*) OVER (PARTITION BY stir) AS seen_in_all
    FROM observed WINDOW w AS (PARTITION BY stir ORDER BY turn)
), starts AS (
    FROM states WINDOW w AS (PARTITION BY stir ORDER BY turn)
    QUALIFY seen = 1 OR rating_letter IS DISTINCT FROM lag(rating_letter) OVER w
        OR rating_score IS DISTINCT FROM lag(rating_score) OVER w
)
SELECT stir, (row_number() OVER w)::INT AS version_no, rating_letter, rating_score,
    seen_at AS valid_from, lead(seen_at) OVER w AS valid_to, lead(turn) OVER w IS NULL AS is_current,
    coalesce(lead(seen) OVER w, seen_in_all + 1) - seen AS observations,
    rating_score - lag(rating_score) OVER w AS score_change
FROM starts WINDOW w AS (PARTITION BY stir ORDER BY turn)
