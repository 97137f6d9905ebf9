SELECT *,
       CASE WHEN stored_errors > 30 THEN 'critical' WHEN stored_errors > 10 THEN 'warning'
            ELSE 'normal' END AS stored_status,
       CASE WHEN current_errors > 30 THEN 'critical' WHEN current_errors > 10 THEN 'warning'
            ELSE 'normal' END AS current_status
FROM (
    SELECT date_trunc('hour', window_start) AS hour_start, service,
           count(*) FILTER (NOT is_current) AS superseded,
           CAST(sum(error_count) AS BIGINT) AS stored_errors,
           CAST(sum(error_count) FILTER (is_current) AS BIGINT) AS current_errors
    FROM {{error_documents}}
    WHERE starts_with(index_name, 'error-counts')
    GROUP BY ALL
)
WHERE superseded > 0
