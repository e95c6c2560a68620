SELECT * FROM document_responses
QUALIFY row_number() OVER (PARTITION BY doc_url, media_type ORDER BY fetched_at DESC, response_id DESC) = 1
