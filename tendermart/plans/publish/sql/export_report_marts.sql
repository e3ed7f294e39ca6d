-- uses: market_summary, monthly_trend, regional_distribution, top_customers, rating_distribution
-- uses: top_contractors, focus_profile, rating_percentiles, opportunity_metrics, rating_vs_benchmark
-- uses: rating_indicator_detail, competitiveness_gaps, capital_competitors, peer_comparison
-- uses: peer_rating_pivot, capital_top_customers, big_capital_tenders
SELECT sheet, section, row_count, volume_sum::BIGINT AS volume_sum FROM (
    SELECT 'market', 'market_summary', count(*), sum(volume) FROM market_summary
    UNION ALL SELECT 'market', 'monthly_trend', count(*), sum(volume) FROM monthly_trend
    UNION ALL SELECT 'market', 'regional_distribution', count(*), sum(volume) FROM regional_distribution
    UNION ALL SELECT 'market', 'top_customers', count(*), sum(volume) FROM top_customers
    UNION ALL SELECT 'market', 'rating_distribution', count(*), NULL FROM rating_distribution
    UNION ALL SELECT 'leaders', 'top_contractors', count(*), NULL FROM top_contractors
    UNION ALL SELECT 'profile', 'focus_profile', count(*), sum(volume) FROM focus_profile
    UNION ALL SELECT 'profile', 'rating_percentiles', count(*), NULL
        FROM rating_percentiles WHERE stir = '900000002'
    UNION ALL SELECT 'profile', 'opportunity_metrics', count(*), NULL
        FROM opportunity_metrics WHERE stir = '900000002'
    UNION ALL SELECT 'profile', 'rating_vs_benchmark', count(*), NULL
        FROM rating_vs_benchmark WHERE company_stir = '900000002'
    UNION ALL SELECT 'profile', 'rating_indicator_detail', count(*), NULL
        FROM rating_indicator_detail WHERE company_stir = '900000002'
    UNION ALL SELECT unnest(['profile', 'recommendations']), 'competitiveness_gaps', count(*), NULL
        FROM competitiveness_gaps WHERE company_stir = '900000002'
    UNION ALL SELECT 'competitors', 'capital_competitors', count(*), sum(volume) FROM capital_competitors
    UNION ALL SELECT 'competitors', 'peer_comparison', count(*), sum(volume) FROM peer_comparison
    UNION ALL SELECT 'competitors', 'peer_rating_pivot', count(*), NULL FROM peer_rating_pivot
    UNION ALL SELECT 'recommendations', 'capital_top_customers', count(*), sum(volume)
        FROM capital_top_customers
    UNION ALL SELECT 'recommendations', 'big_capital_tenders', count(*), NULL FROM big_capital_tenders
) sections(sheet, section, row_count, volume_sum)
