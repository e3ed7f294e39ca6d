-- uses: _aliases
WITH RECURSIVE reachable(stir, other) AS (
    SELECT stir, stir FROM companies
    UNION
    SELECT r.stir, b.stir FROM reachable r JOIN _aliases a ON a.stir = r.other JOIN _aliases b USING (alias)
)
SELECT stir, min(other) AS group_stir, count(*) AS group_size,
    (SELECT count(*) FROM _aliases a WHERE a.stir = r.stir)::INT AS aliases
FROM reachable r GROUP BY stir
