SELECT pair.*, count(*) AS shared_officers, min(a.officer_id) AS first_officer_id
FROM similar_company_names AS pair
JOIN known_posts AS a ON a.company = failed_number
JOIN known_posts AS b ON b.company = active_number AND b.officer_id = a.officer_id
GROUP BY ALL
