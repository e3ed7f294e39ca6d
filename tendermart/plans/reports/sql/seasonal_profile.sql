-- uses: fill_tender_regions
SELECT *, 100 * tenders / sum(tenders) OVER (PARTITION BY region) AS share_pct,
    tenders = max(tenders) OVER (PARTITION BY region) AS is_peak
FROM (
    SELECT region, month_no, count(*) FILTER (month(deal_date) = month_no) AS tenders,
        coalesce(sum(deal_cost) FILTER (month(deal_date) = month_no), 0)::DECIMAL(28, 2) AS volume
    FROM (
        SELECT coalesce(f.region, 'Не определён') AS region, deal_date, deal_cost,
            unnest(generate_series(1, 12))::INT AS month_no
        FROM tender_results JOIN fill_tender_regions f USING (deal_id)
        WHERE deal_date BETWEEN DATE '2022-03-01' AND DATE '2026-02-28'
    )
    GROUP BY region, month_no
)
