SELECT width, sum(holders)::BIGINT AS officers, count(digits) AS aliases,
       count(*) FILTER (len(digits) <> width) AS malformed, count(*) FILTER (holders > 1) AS shared_aliases,
       sum(if(holders > 1, holders, 0))::BIGINT AS officers_affected, malformed + shared_aliases = 0 AS passed
FROM (SELECT width, md5(officer_id || 'test-salt')[:width] AS digits, count(officer_id) AS holders
      FROM (SELECT unnest([4, 6, 8, 12]) AS width)
      LEFT JOIN director_network_risk ON true
      GROUP BY ALL)
GROUP BY width
