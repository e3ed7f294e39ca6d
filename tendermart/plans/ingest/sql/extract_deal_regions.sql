-- uses: parse_deal_records
SELECT page_id, record_no, coalesce(in_customer, in_category) AS region,
    CASE WHEN in_customer IS NOT NULL THEN 'customer' WHEN in_category IS NOT NULL THEN 'category' END
        AS found_in
FROM (
    SELECT page_id, record_no,
        (SELECT arg_min(spelling, priority) FROM region_spellings
            WHERE kind = 'name' AND contains(lower(customer_name), lower(spelling))) AS in_customer,
        (SELECT arg_min(spelling, priority) FROM region_spellings
            WHERE kind = 'name' AND contains(lower(deal_description), lower(spelling))) AS in_category
    FROM parse_deal_records
)
