-- uses: ingest_deals
WITH reached AS (
    SELECT greatest(DATE '2026-03-01', max((fetched_at AT TIME ZONE 'UTC')::DATE)) AS report_day
    FROM deal_pages
), deals AS (
    SELECT *, deal_date >= report_day - INTERVAL 12 MONTH AS won,
        CASE WHEN won AND start_cost > 0 THEN
            (((start_cost::DECIMAL(22, 2) - deal_cost) * 100)::HUGEINT * 100000000000000000
                // (start_cost::DECIMAL(22, 2) * 100)::HUGEINT)::DECIMAL(38, 0) * 0.000000000000001
        END AS discount
    FROM ingest_deals, reached WHERE provider_stir IS NOT NULL
)
SELECT provider_stir AS stir, report_day, count(*) FILTER (won) AS total_wins,
    coalesce(sum(deal_cost) FILTER (won), 0)::DECIMAL(28, 2) AS total_contract_value,
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100 AS avg_discount_pct,
    min(deal_date) FILTER (won) AS first_tender_date, max(deal_date) FILTER (won) AS last_tender_date,
    count(*) FILTER (deal_date >= DATE '2025-03-01' AND NOT won) AS expired
FROM deals GROUP BY ALL
