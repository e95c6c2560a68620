SELECT make_timestamp(epoch_us(called_at))::DATE AS call_date, coalesce(query_type, '(none)') AS query_type,
       count(*) AS calls, sum(tokens_in)::BIGINT AS in_tokens, sum(tokens_out)::BIGINT AS out_tokens,
       sum(cost) / 1000000 AS cost_gbp, sum(cost) > 100000 AS over_budget
FROM costed_calls
GROUP BY 1, 2
