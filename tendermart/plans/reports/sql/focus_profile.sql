-- uses: peer_comparison
SELECT p.*, source FROM peer_comparison p JOIN companies USING (stir) WHERE is_focus
