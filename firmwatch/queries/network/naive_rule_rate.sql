SELECT count(*) FILTER (adverse_companies >= 3) AS flagged, count(*) AS base,
       ((2000 * flagged + base) // nullif(2 * base, 0)) / 10 AS pct
FROM calibration_profile
