-- uses: _deals
SELECT period, count(deal_id) AS total_tenders, count(DISTINCT provider_stir) AS unique_winners,
    coalesce(round(sum(deal_cost)), 0)::BIGINT AS volume,
    round(avg(deal_cost))::BIGINT AS avg_deal_size,
    round(trunc(sum(discount) * 1000)::HUGEINT // count(discount) / 10) / 100 AS avg_discount,
    round(avg(participants_count * 10::BIGINT)) / 10 AS avg_participants,
    min(deal_date) AS earliest_date, max(deal_date) AS latest_date
FROM (VALUES ('all'), ('12m')) periods(period) LEFT JOIN _deals ON period = 'all' OR recent
GROUP BY period
