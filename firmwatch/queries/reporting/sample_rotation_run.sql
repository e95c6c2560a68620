SELECT company_number, company_number IN (SELECT company_number FROM rotated_sample) AS in_sample,
       earlier.is_enriched AS was_enriched, later.is_enriched, later.is_ai_extracted,
       earlier.risk_score AS old_score, later.risk_score AS new_score,
       earlier.risk_tier AS old_tier, later.risk_tier AS new_tier
FROM rotated_scores AS later
JOIN risk_fact_build AS earlier USING (company_number)
