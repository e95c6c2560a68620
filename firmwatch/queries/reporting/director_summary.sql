SELECT director, risk_label,
       row_number() OVER (ORDER BY sum(insolvent_companies) DESC, director, risk_label) AS position,
       sum(total_companies)::BIGINT AS total_companies, sum(insolvent_companies)::BIGINT AS insolvent_companies,
       sum(dissolved_companies)::BIGINT AS dissolved_companies
FROM (SELECT *, MAP {'network_risk_high': 'High', 'network_risk_medium': 'Medium', 'none': 'None'}[classification]
                    AS risk_label
      FROM mask_directors)
GROUP BY director, risk_label
