SELECT company_number, risk_tier, risk_score, count(flag_name) AS all_flags, count(*) FILTER (chosen) AS chosen_flags,
       coalesce(string_agg(flag_name, '; ' ORDER BY flag_name) FILTER (chosen), '') AS chosen_names
FROM risk_fact_build
LEFT JOIN (SELECT company_number, flag_name,
                  flag_name IN ('Accounts overdue', 'Network risk (high)', 'Going concern (AI)') AS chosen
           FROM flags_long) USING (company_number)
WHERE risk_tier IN ('High', 'Medium')
GROUP BY ALL
