WITH next_month AS (
    WITH companies_raw AS (SELECT * FROM register_bulk_load)
    SELECT * FROM {risk_fact_build}
)
SELECT coalesce(a.risk_tier, 'Absent') AS old_tier, coalesce(b.risk_tier, 'Absent') AS new_tier, count(*) AS companies,
       sum(coalesce(b.risk_score, 0) - coalesce(a.risk_score, 0))::BIGINT AS score_change
FROM risk_fact_build AS a
FULL JOIN next_month AS b USING (company_number)
GROUP BY ALL
