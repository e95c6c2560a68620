SELECT date_trunc('minute', fetched_at) - to_minutes(back) AS window_start, count(*) AS calls,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (coalesce(status, 0) NOT IN (200, 404, 429)) AS failed, calls > 600 AS over_limit
FROM (SELECT fetched_at, status, unnest(range(5)) AS back FROM judged_responses)
GROUP BY window_start
