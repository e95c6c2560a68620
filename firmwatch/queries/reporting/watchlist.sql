SELECT company_number, row_number() OVER (ORDER BY risk_score DESC, company_number) AS position,
       company_name, company_status, post_town, sic_description, risk_score, risk_tier,
       ['0-2', '3-5', '6+'][1 + least(risk_score // 3, 2)] AS score_band
FROM company_report
