-- Distinct deal pages; document is null where the payload is no JSON.
SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document
FROM (SELECT DISTINCT * FROM deal_pages)
