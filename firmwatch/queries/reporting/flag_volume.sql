SELECT flag_name, (row_number() OVER (ORDER BY count(*) DESC, flag_name))::INT AS position,
       flag_severity, count(*) AS companies
FROM flags_long
GROUP BY flag_name, flag_severity
