SELECT officer_id, count(*) AS appointments, (sum(count(*)) OVER ())::BIGINT AS all_appointments
FROM flatten_officers
WHERE officer_id IS NOT NULL
GROUP BY officer_id
QUALIFY 1000 * appointments >= all_appointments
