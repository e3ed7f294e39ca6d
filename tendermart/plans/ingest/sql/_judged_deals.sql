-- Every deal record with all that is known about it, numbered in feed order.
-- uses: _deal_records, parse_deal_records, filter_construction_deals, extract_deal_regions
SELECT *, accepted AND problem IS NULL AS kept,
    row_number() OVER (ORDER BY fetched_at, page_id, record_no) AS turn
FROM _deal_records
JOIN parse_deal_records USING (page_id, record_no)
JOIN filter_construction_deals USING (page_id, record_no)
JOIN extract_deal_regions USING (page_id, record_no)
