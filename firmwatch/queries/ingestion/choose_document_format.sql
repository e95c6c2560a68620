WITH metadata AS (
    SELECT doc_url, status, try(json_type(decode(payload))) AS shape,
           if(status = 200, try(json_keys(decode(payload), '$.resources')), NULL) AS offered
    FROM last_downloads
    WHERE media_type = 'application/json'
), xhtml AS (
    SELECT doc_url, status FROM last_downloads WHERE media_type = 'application/xhtml+xml'
)
SELECT doc_url,
       CASE WHEN 'application/xhtml+xml' IN offered AND xhtml.status = 200 THEN 'xhtml'
            WHEN 'application/pdf' IN offered THEN 'pdf_only' END AS doc_format,
       CASE WHEN metadata.status IS NULL THEN 'metadata_not_landed'
            WHEN metadata.status = 200 AND shape IS DISTINCT FROM 'OBJECT' THEN 'metadata_unreadable'
            WHEN 'application/xhtml+xml' IN offered AND xhtml.status IS NULL THEN 'xhtml_not_landed' END AS problem
FROM metadata
FULL JOIN xhtml USING (doc_url)
