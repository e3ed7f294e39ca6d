-- uses: ingest_company_listing
SELECT * EXCLUDE (outcome) FROM ingest_company_listing
