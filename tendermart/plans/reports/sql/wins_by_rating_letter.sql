SELECT *, 100 * tenders / sum(tenders) OVER (PARTITION BY is_big) AS share_pct
FROM (
    SELECT coalesce(nullif(c.rating_letter, ''), 'unrated') AS rating_letter,
        coalesce(deal_cost > 500000000, false) AS is_big, count(*) AS tenders,
        count(DISTINCT provider_stir) AS winners, coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume,
        avg(participants_count) AS avg_participants
    FROM tender_results LEFT JOIN companies c ON stir = provider_stir
    WHERE deal_date >= DATE '2025-03-15'
    GROUP BY 1, 2
)
