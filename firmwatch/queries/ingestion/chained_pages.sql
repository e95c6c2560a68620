-- The pages of every history whose chain from offset 0 meets no throttled or failed page.
WITH RECURSIVE page AS (
    SELECT request_key AS officer_id, start_index, outcome, body,
           coalesce(json_extract(body, '$.items[*]'), []) AS items,
           try_cast(body ->> 'total_results' AS INT) AS total_results
    FROM triage_responses
    WHERE endpoint = 'appointments'
), chain AS (
    SELECT * FROM page WHERE start_index = 0
    UNION ALL
    SELECT page.*
    FROM chain
    JOIN page ON page.officer_id = chain.officer_id AND page.start_index = chain.start_index + len(chain.items)
    WHERE len(chain.items) > 0 AND page.start_index < chain.total_results
)
SELECT * FROM chain QUALIFY bool_and(outcome IN ('ok', 'absent')) OVER (PARTITION BY officer_id)
