SELECT doc_id, index_name, window_start, service, error_count, is_current
FROM {{error_documents}}
WHERE starts_with(index_name, 'error-counts') AND service IN {{charted_services}}
  AND window_start BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-02-15' AND error_count >= 3
