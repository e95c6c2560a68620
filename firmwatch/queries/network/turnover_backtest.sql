WITH replay AS (
    SELECT *, last_day(DATE '2024-06-01' + to_months(unnest(range(25))::INT)) AS as_of FROM human_rows
), counted AS (
    SELECT company_number, as_of,
           count(*) FILTER (as_of - appointed_effective BETWEEN 0 AND 365 OR as_of - resigned_on BETWEEN 0 AND 365)
               AS officer_changes
    FROM replay
    GROUP BY company_number, as_of
)
SELECT *, lag(officer_changes) OVER (PARTITION BY company_number ORDER BY as_of) < 3 AS newly_flagged
FROM counted
QUALIFY officer_changes >= 3 AND newly_flagged IS NOT NULL
