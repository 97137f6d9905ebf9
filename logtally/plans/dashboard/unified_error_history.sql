SELECT event_date, service, source, CAST(sum(errors) AS BIGINT) AS errors
FROM (
    SELECT CAST(window_start AS DATE) AS event_date, service, 'documents' AS source, error_count AS errors
    FROM {{current_errors}}
    UNION ALL SELECT CAST(event_time AS DATE), service, 'lake', 1 FROM {{timed_logs}} WHERE level = 'ERROR'
    UNION ALL SELECT CAST(event_time AS DATE), service, 'topic', 1
              FROM {{timed_messages}} WHERE level = 'ERROR'
)
WHERE source = CASE WHEN event_date < DATE '2024-02-19' THEN 'documents'
                    WHEN event_date <= DATE '2024-03-03' THEN 'lake' ELSE 'topic' END
GROUP BY ALL
