WITH recent AS (
    FROM tender_results WHERE deal_date >= DATE '2025-03-15'
), figures AS (
    SELECT stir,
        CASE WHEN coalesce(rating_score, 0) = 0 THEN 5 ELSE 40 - rating_score END::DECIMAL(7, 2)
            AS points_to_target,
        (SELECT sum(deal_cost) FROM recent WHERE provider_stir = stir)::DECIMAL(28, 2) AS own_volume,
        (SELECT coalesce(round(sum(deal_cost)), 0)::BIGINT // 100 FROM recent) AS one_percent
    FROM companies
), labels AS (
    SELECT amount,
        CASE
            WHEN abs(amount) >= 1e12 THEN format('{:,.2f} трлн UZS', round_even(amount / 1e10, 0) / 100)
            WHEN abs(amount) >= 1e9 THEN format('{:,.1f} млрд UZS', round_even(amount / 1e8, 0) / 10)
            WHEN abs(amount) >= 1e6 THEN format('{:,} млн UZS', round_even(amount / 1e6, 0)::BIGINT)
            ELSE format('{:,} UZS', round_even(amount / 1, 0)::BIGINT)
        END AS label
    FROM (SELECT own_volume AS amount FROM figures UNION SELECT one_percent FROM figures)
)
SELECT stir, points_to_target, own_volume, coalesce(own.label, '—') AS own_volume_text, one_percent,
    market.label AS one_percent_text
FROM figures
LEFT JOIN labels own ON own.amount = own_volume
JOIN labels market ON market.amount = one_percent
