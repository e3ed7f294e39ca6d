-- uses: top_contractors, opportunity_metrics
SELECT place, stir, canonical_name, rating_letter,
    CASE WHEN rating_letter SIMILAR TO 'A{1,3}|B{1,3}|C{1,3}|D{1,3}' THEN rating_letter[1] END
        AS rating_band,
    total_wins, round(total_contract_value)::BIGINT AS volume,
    CASE WHEN own_volume IS NULL THEN '0 UZS' ELSE own_volume_text END AS volume_text,
    is_focus, in_capital
FROM top_contractors JOIN opportunity_metrics USING (stir)
