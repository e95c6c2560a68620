SELECT ['sector_town', 'sector', 'town', 'all'][1 + grouping(code, place)] AS level,
       coalesce(code, '(all)') AS sector, coalesce(place, '(all)') AS town,
       count(*) AS companies, count(*) FILTER (is_enriched) AS enriched,
       count(*) FILTER (risk_tier = 'High') AS high_risk, count(*) FILTER (risk_tier = 'Medium') AS medium_risk,
       avg(risk_score) AS mean_score, max(risk_score) AS max_score
FROM (SELECT fact.*, coalesce(fact.sic_code, '(none)') AS code,
             coalesce(nullif(upper(trim(post_town, ' ')), ''), '(none)') AS place
      FROM risk_fact_build AS fact
      JOIN clean_companies USING (company_number))
GROUP BY CUBE (code, place)
HAVING count(*) > 0
