-- Each model call once, with its cost in millionths of a pound.
SELECT DISTINCT call_id, query_type, called_at,
       coalesce(in_tokens, 0) AS tokens_in, coalesce(out_tokens, 0) AS tokens_out, tokens_in + 5 * tokens_out AS cost
FROM model_calls
