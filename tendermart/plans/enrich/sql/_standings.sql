-- uses: company_tender_stats
SELECT * FROM companies JOIN company_tender_stats USING (stir)
