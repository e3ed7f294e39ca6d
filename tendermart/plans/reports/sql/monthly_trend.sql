-- uses: _deals
SELECT deal_month, count(*) AS tenders, round(sum(deal_cost))::BIGINT AS volume
FROM _deals WHERE recent GROUP BY deal_month
