-- uses: _type_steps
SELECT stir, t0 AS previous_type, t5 AS company_type, t0 IS DISTINCT FROM t5 AS changed
FROM _type_steps
