SELECT risk_tier, (row_number() OVER (ORDER BY count(*) DESC, risk_tier))::INT AS position,
       count(*) AS companies, count(*) / sum(count(*)) OVER () AS share
FROM risk_fact_build
GROUP BY risk_tier
