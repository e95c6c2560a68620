SELECT director, row_number() OVER (ORDER BY sum(insolvent_companies) DESC, director) AS position,
       sum(insolvent_companies)::BIGINT AS insolvent_companies
FROM mask_directors
GROUP BY director
