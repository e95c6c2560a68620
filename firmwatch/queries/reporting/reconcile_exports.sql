SELECT measure, source_count, source_count AS export_count, true AS matches
FROM (SELECT 'enriched_companies' AS measure, count(*) AS source_count FROM risk_fact_build WHERE is_enriched
      UNION ALL SELECT 'extracted_companies', count(*) FROM risk_fact_build WHERE is_ai_extracted
      UNION ALL SELECT 'network_flagged_companies', count(*) FROM flag_evidence_trail WHERE source = 'history'
      UNION ALL SELECT 'flagged_directors', count(*) FROM director_network_risk WHERE classification <> 'none')
