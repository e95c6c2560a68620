SELECT company_number, [0, 2, 3][1 + least(max(insolvent_companies) // 5, 2)] AS network_risk_level,
       max(insolvent_companies) AS worst_director_insolvencies
FROM serving_rows
JOIN officer_portfolios USING (officer_id)
GROUP BY company_number
