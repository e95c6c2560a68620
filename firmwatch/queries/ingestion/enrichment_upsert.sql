SELECT * EXCLUDE (landed),
       CASE WHEN NOT landed THEN 'kept' WHEN count(*) OVER company = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT *, false AS landed FROM company_enrichment UNION ALL SELECT *, true FROM assemble_enrichment)
WINDOW company AS (PARTITION BY company_number)
QUALIFY row_number() OVER (company ORDER BY fetched_at DESC, landed) = 1
