WITH layers AS (
    SELECT deal_id, d.region AS own, c.region AS provider,
        (SELECT arg_min(canonical, priority) FROM region_spellings
            WHERE contains(lower(customer_name), lower(spelling))
                OR contains(lower(deal_description), lower(spelling))) AS in_text
    FROM tender_results d LEFT JOIN companies c ON stir = provider_stir
)
SELECT deal_id, coalesce(canonical, own, provider, in_text) AS region,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN provider IS NOT NULL THEN 'provider'
        WHEN in_text IS NOT NULL THEN 'text'
        ELSE 'none'
    END AS filled_by
FROM layers
LEFT JOIN region_spellings ON spelling = coalesce(own, provider) AND kind IN ('name', 'variant')
