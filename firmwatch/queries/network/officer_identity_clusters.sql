WITH RECURSIVE keyed AS (
    SELECT DISTINCT officer_id, unnest([
        'id ' || officer_id,
        'number ' || nullif(person_number, ''),
        dob_year || ' ' || dob_month || ' ' || nullif(regexp_replace(lower(officer_name), '\PL', '', 'g'), '')
    ]) AS match_key
    FROM human_rows
    WHERE officer_id IS NOT NULL
), same AS (
    SELECT DISTINCT officer_id, officer_id AS other FROM keyed
    UNION
    SELECT same.officer_id, b.officer_id
    FROM same
    JOIN keyed AS a ON a.officer_id = same.other
    JOIN keyed AS b USING (match_key)
)
SELECT same.officer_id, min(other) AS person_id, count(DISTINCT other) AS person_ids,
       count(DISTINCT company) AS person_insolvent_companies
FROM same
LEFT JOIN company_links AS link ON link.officer_id = same.other AND insolvent
GROUP BY ALL
