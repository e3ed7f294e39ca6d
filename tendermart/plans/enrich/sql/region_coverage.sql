-- uses: fill_tender_regions
SELECT count(*) AS total_tenders,
    count(*) FILTER (d.region != f.region) AS normalized,
    count(*) FILTER (filled_by = 'provider') AS from_provider,
    count(*) FILTER (filled_by = 'text') AS from_text,
    count(*) FILTER (d.region IS DISTINCT FROM f.region) AS total_changed,
    count(*) FILTER (f.region IS NULL) AS still_null,
    coalesce(round(count(f.region) * 1000 / nullif(count(*), 0)) / 10, 0) AS coverage_pct
FROM tender_results d JOIN fill_tender_regions f USING (deal_id)
