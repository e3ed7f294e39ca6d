WITH deals AS (
    SELECT customer_name, deal_cost, region FROM tender_results
    UNION ALL SELECT customer_name, deal_cost, region FROM archived_deals
), forms AS (
    SELECT (SELECT map(list(letter), list(latin)) FROM letter_spellings) AS letters,
        (SELECT map(list(short_form), list(full_form)) FROM name_abbreviations) AS words
), spellings AS (
    SELECT customer_name, nullif(array_to_string([
        nullif(coalesce(words[word], word), '') FOR word IN regexp_extract_all(
            array_to_string(
                [coalesce(letters[c], c) FOR c IN string_split(lower(customer_name), '')], ''),
            '[\p{L}0-9]+')
    ], ' '), '') AS buyer_key
    FROM (SELECT DISTINCT customer_name FROM deals WHERE customer_name IS NOT NULL), forms
), keyed AS (
    SELECT buyer_key, customer_name, canonical, deal_cost,
        count(*) OVER (PARTITION BY buyer_key, customer_name) AS same_name,
        count(canonical) OVER (PARTITION BY buyer_key, canonical) AS same_region
    FROM deals JOIN spellings USING (customer_name)
    LEFT JOIN region_spellings ON region = spelling AND kind IN ('name', 'variant')
    WHERE buyer_key IS NOT NULL
), buyers AS (
    SELECT buyer_key, first(customer_name ORDER BY same_name DESC, customer_name) AS buyer_name,
        first(canonical ORDER BY same_region DESC, canonical) AS region, count(*) AS tenders,
        coalesce(sum(deal_cost), 0)::DECIMAL(28, 2) AS volume,
        rank() OVER (ORDER BY volume DESC) AS volume_rank
    FROM keyed GROUP BY buyer_key
)
SELECT * FROM spellings LEFT JOIN buyers USING (buyer_key)
