-- uses: rating_breakdown, best_rated_benchmark
SELECT company_stir, category_code, earned, possible, pct, avg_earned AS benchmark_earned,
    avg_pct AS benchmark_pct, round(pct - avg_pct, 1) AS difference,
    CASE WHEN difference > 0 THEN 'strong' WHEN difference < -5 THEN 'weak' ELSE 'neutral' END
        AS standing
FROM rating_breakdown LEFT JOIN best_rated_benchmark USING (category_code)
