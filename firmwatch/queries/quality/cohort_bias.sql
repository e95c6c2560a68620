SELECT if(is_enriched, 'enriched', 'bulk') AS cohort, count(*) AS companies,
       count(*) FILTER (f_accounts_overdue) AS overdue, overdue / companies AS overdue_rate,
       sqrt(overdue_rate * (1 - overdue_rate) / companies) AS standard_error
FROM risk_fact_build
GROUP BY is_enriched
