SELECT count(*) AS assessable_companies,
       (SELECT companies_flagged FROM threshold_sweep
        WHERE definition = 'adverse' AND threshold = 3 AND min_percent = 0) AS v1_flagged,
       count(*) FILTER (network_risk_level = 3) AS v3_high, count(*) FILTER (network_risk_level = 2) AS v3_medium,
       v3_high + v3_medium AS v3_flagged
FROM network_risk_build
