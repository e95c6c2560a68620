SELECT grouping(query_type) = 1 AS is_total, query_type, count(*) AS calls,
       ((sum(cost) + 5 * calls) // (10 * calls)) / 100000 AS mean_gbp,
       ((list(cost ORDER BY cost)[1 + 95 * calls // 100] + 5) // 10) / 100000 AS p95_gbp,
       ((sum(cost) + 50) // 100) / 10000 AS total_gbp
FROM costed_calls
GROUP BY ROLLUP (query_type)
HAVING count(*) > 0
