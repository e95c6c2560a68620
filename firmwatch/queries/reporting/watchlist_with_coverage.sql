SELECT watchlist.*, is_enriched, is_ai_extracted FROM watchlist JOIN risk_fact_build USING (company_number)
