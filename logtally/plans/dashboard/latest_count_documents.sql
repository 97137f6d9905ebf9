SELECT series,
       CAST(row_number() OVER newest AS INTEGER) AS place,
       doc_id, index_name, window_start, service, CAST(events AS BIGINT) AS events
FROM (
    SELECT 'errors' AS series, doc_id, index_name, window_start, service, error_count AS events
    FROM {{error_documents}}
    UNION ALL
    SELECT 'requests', doc_id, index_name, window_start, service, request_count FROM {{request_documents}}
)
WINDOW newest AS (PARTITION BY series ORDER BY window_start DESC, service NULLS LAST, doc_id DESC)
QUALIFY place <= 5
