SELECT * EXCLUDE (adverse_companies),
       ['none', 'network_risk_medium', 'network_risk_high'][1 + least(insolvent_companies // 5, 2)] AS classification
FROM officer_portfolios
