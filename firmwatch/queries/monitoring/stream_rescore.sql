WITH rescored AS (
    WITH company_enrichment AS (SELECT * FROM stream_enrichment_upsert)
    SELECT * FROM {risk_fact_build}
)
SELECT company_number, a.risk_score AS old_score, b.risk_score AS new_score,
       a.risk_tier AS old_tier, b.risk_tier AS new_tier, old_score < 6 AND new_score >= 6 AS entered_high
FROM risk_fact_build AS a
JOIN rescored AS b USING (company_number)
WHERE a.risk_score <> b.risk_score
