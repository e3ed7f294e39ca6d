-- Deals with their discount and month. DuckDB divides decimals as doubles, which would misplace
-- exact halves, so the discount is found by integer division, to 15 decimals. Its means are
-- likewise cut to thousandths by integer division and only then rounded.
SELECT *,
    CASE WHEN start_cost > 0 THEN
        (((start_cost::DECIMAL(22, 2) - deal_cost) * 100)::HUGEINT * 100000000000000000
            // (start_cost::DECIMAL(22, 2) * 100)::HUGEINT)::DECIMAL(38, 0) * 0.000000000000001
    END AS discount,
    CASE WHEN start_cost > 0 THEN discount ELSE 0 END AS discount_or_zero,
    strftime(deal_date, '%Y-%m') AS deal_month,
    deal_date >= DATE '2025-03-15' AS recent
FROM tender_results
