-- uses: _deal_documents, _judged_deals
SELECT page_id, record_no, run_id, page_no, problem AS reason, record::VARCHAR AS raw_text
FROM _judged_deals WHERE accepted AND problem IS NOT NULL
UNION ALL
SELECT page_id, 0, run_id, page_no, 'bad_page', payload FROM _deal_documents WHERE document IS NULL
