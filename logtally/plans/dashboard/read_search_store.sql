WITH kept AS (
    SELECT *, doc_id = max(doc_id) OVER (PARTITION BY series, index_name, window_start, service) AS is_current
    FROM (
        SELECT 'errors' AS series, doc_id, index_name, timezone('UTC', window_start) AS window_start, service,
               error_count AS counted
        FROM error_count_docs WHERE starts_with(index_name, 'error-counts')
        UNION ALL
        SELECT 'requests', doc_id, index_name, timezone('UTC', window_start), service, request_count
        FROM request_count_docs WHERE starts_with(index_name, 'request-counts')
    )
    WHERE window_start BETWEEN TIMESTAMP '2024-01-30' AND TIMESTAMP '2024-02-18'
)
SELECT series, index_name, count(*) AS documents, count(*) FILTER (is_current) AS current_documents,
       CAST(sum(counted) FILTER (is_current) AS BIGINT) AS events,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM kept
GROUP BY ALL
