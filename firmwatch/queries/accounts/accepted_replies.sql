SELECT reply.*, model, called_at
FROM parse_extractions AS reply
JOIN (SELECT DISTINCT call_id, model, called_at FROM model_calls) USING (call_id)
WHERE outcome = 'accepted'
