-- uses: _deals
SELECT row_number() OVER (ORDER BY sum(deal_cost) DESC NULLS FIRST, d.region NULLS LAST)::INT AS place,
    coalesce(d.region, 'Не определён') AS region, count(*) AS tenders,
    round(sum(deal_cost))::BIGINT AS volume,
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100 AS avg_discount
FROM _deals d WHERE recent GROUP BY d.region
