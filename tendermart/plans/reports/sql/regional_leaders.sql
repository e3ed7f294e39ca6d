-- uses: fill_tender_regions, classify_companies
WITH covered AS (
    SELECT f.region, provider_stir AS stir, deal_cost,
        coalesce(sum(deal_cost) OVER (PARTITION BY f.region), 0)::DECIMAL(28, 2) AS region_volume
    FROM tender_results JOIN fill_tender_regions f USING (deal_id)
    WHERE deal_date >= DATE '2025-03-15' AND f.region != ''
)
SELECT region, stir, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, stir)::INT AS place,
    count(*) AS wins, coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume, region_volume,
    volume / nullif(region_volume, 0) * 100 AS share_pct
FROM covered JOIN classify_companies USING (stir)
WHERE company_type NOT IN ('consultant', 'laboratory', 'assessor', 'other')
GROUP BY region, stir, region_volume
QUALIFY place <= 15
