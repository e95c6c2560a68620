WITH RECURSIVE page AS (
    SELECT request_key AS officer_id, start_index, len(json_extract(body, '$.items[*]')) AS size,
           try_cast(body ->> 'total_results' AS INT) AS total
    FROM judged_responses
    WHERE endpoint = 'appointments' AND outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_key, start_index ORDER BY fetched_at DESC, response_id DESC) = 1
), walk AS (
    SELECT DISTINCT officer_id, 0::BIGINT AS start_index FROM page
    UNION
    SELECT officer_id, start_index + size FROM walk JOIN page USING (officer_id, start_index)
)
SELECT officer_id, count(*) AS page_count, sum(size)::BIGINT AS item_count, next_index,
       max(total) FILTER (start_index = 0) AS total_results,
       bool_or(start_index = 0 AND coalesce(total, 0) <= next_index) AS complete
FROM page
JOIN (SELECT officer_id, max(start_index) AS next_index FROM walk GROUP BY ALL) USING (officer_id)
GROUP BY officer_id, next_index
