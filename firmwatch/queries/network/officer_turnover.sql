SELECT company_number, count(*) FILTER (recent) AS recent_officer_changes,
       count(DISTINCT officer_id) FILTER (recent) AS recent_officers
FROM (SELECT *, appointed_effective >= DATE '2025-07-21' OR resigned_on >= DATE '2025-07-21' AS recent FROM human_rows)
GROUP BY ALL
