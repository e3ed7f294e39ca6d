-- uses: ingest_deals
SELECT * EXCLUDE (outcome) FROM ingest_deals
