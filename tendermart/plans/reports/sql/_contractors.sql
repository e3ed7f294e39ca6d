-- uses: _standings
SELECT * FROM _standings WHERE company_type NOT IN ('consultant', 'laboratory', 'assessor', 'other')
