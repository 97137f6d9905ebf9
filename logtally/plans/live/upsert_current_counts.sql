SELECT index_name, window_start, service, window_end, doc_id, CAST(error_count AS BIGINT) AS error_count
FROM {{error_documents}}
WHERE is_current
