WITH RECURSIVE edge AS (
    SELECT DISTINCT officer_id, company, max(insolvent::DOUBLE) OVER (PARTITION BY company) AS base FROM company_links
), arc AS (
    SELECT 'officer' AS node_type, officer_id AS node_id, 'company' AS to_type, company AS to_id, base FROM edge
    UNION ALL
    SELECT 'company', company, 'officer', officer_id, 0 FROM edge
), spread AS (
    SELECT 0 AS step, to_type AS node_type, to_id AS node_id, count(*) AS degree, max(base) AS exposure
    FROM arc
    GROUP BY to_type, to_id
    UNION ALL
    SELECT step + 1, to_type, to_id, count(*), 0.15 * max(base) + 0.85 * sum(exposure / degree)
    FROM spread
    JOIN arc USING (node_type, node_id)
    WHERE step < 20
    GROUP BY step, to_type, to_id
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 20
