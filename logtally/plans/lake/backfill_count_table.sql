SELECT window_start, service, count(*) AS request_count, count(*) FILTER (level = 'ERROR') AS error_count
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start FROM {{timed_logs}})
WHERE received_at < window_start + INTERVAL 30 SECOND
   OR CAST(window_start AS DATE) BETWEEN DATE '2024-02-24' AND DATE '2024-02-29'
GROUP BY ALL
