-- uses: _type_steps, region_coverage, _standings
SELECT coalesce(sum(
        (t0 != t1)::INT + (t1 != t2)::INT + (t2 != t3)::INT + (t3 != t4)::INT + (t4 != t5)::INT
    ), 0)::BIGINT AS classified,
    (SELECT total_changed FROM region_coverage) AS regions_filled,
    count(*) FILTER (total_wins > 0) AS tender_stats,
    count(*) FILTER (stir IN (SELECT provider_stir FROM tender_results)) AS active_regions,
    count(*) FILTER (total_wins > 0 AND rating_fetched_at IS NOT NULL AND source != 'both')
        AS source_marked
FROM _type_steps JOIN _standings USING (stir)
