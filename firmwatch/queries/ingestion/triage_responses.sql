SELECT *, count(*) OVER request AS responses, count(*) FILTER (status = 429) OVER request AS throttled
FROM judged_responses
WINDOW request AS (PARTITION BY request_key, endpoint, start_index)
QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
