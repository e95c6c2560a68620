-- Each API response once, with its verdict. Only a usable one keeps its body.
SELECT DISTINCT request_key, endpoint, coalesce(start_index, 0) AS start_index,
       CASE WHEN status = 200 AND try(json_type(body)) = 'OBJECT' THEN 'ok'
            WHEN status = 404 THEN 'absent' WHEN status = 429 THEN 'retry' ELSE 'failed' END AS outcome,
       response_id, status, if(outcome = 'ok', body, NULL) AS body, fetched_at
FROM api_responses
