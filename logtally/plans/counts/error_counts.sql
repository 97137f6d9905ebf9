SELECT strftime(bucket, '%Y-%m-%dT%H:%M:%S.000Z') AS window_start,
       strftime(bucket + INTERVAL 10 SECOND, '%Y-%m-%dT%H:%M:%S.000Z') AS window_end,
       service, count(*) AS error_count
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS bucket FROM {{timed_logs}})
WHERE level = 'ERROR'
GROUP BY ALL
