WITH RECURSIVE least_reached(company, network_id) USING KEY (company) AS (
    SELECT DISTINCT company, company FROM known_posts
    UNION ALL
    SELECT post.company, min(offered)
    FROM (SELECT officer_id, min(network_id) AS offered
          FROM least_reached
          JOIN known_posts USING (company)
          GROUP BY ALL)
    JOIN known_posts AS post USING (officer_id)
    JOIN recurring.least_reached AS known ON known.company = post.company AND offered < known.network_id
    GROUP BY post.company
), size AS (
    SELECT network_id, count(DISTINCT company) AS network_companies, count(DISTINCT officer_id) AS network_officers
    FROM least_reached
    JOIN known_posts USING (company)
    GROUP BY ALL
)
SELECT company AS company_number, size.* FROM least_reached JOIN size USING (network_id)
