WITH errors AS (
    SELECT *, CASE WHEN broker_time < TIMESTAMP '2024-03-05' THEN 1 ELSE 2 END AS batch_no,
           max(event_time) FILTER (broker_time < TIMESTAMP '2024-03-05') OVER () AS latest
    FROM {{timed_messages}}
    WHERE level = 'ERROR'
)
SELECT batch_no, window_start, service,
       CAST(sum(count(*)) OVER (PARTITION BY window_start, service ORDER BY batch_no) AS BIGINT)
           AS error_count
FROM errors
WHERE batch_no = 1 OR latest IS NULL OR window_start + INTERVAL 30 SECOND > latest
GROUP BY batch_no, window_start, service
