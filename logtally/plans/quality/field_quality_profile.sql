SELECT service, count(*) AS events,
       count(*) FILTER (event_time IS NULL) AS bad_times,
       count(*) FILTER (abs(epoch_us(event_time) - epoch_us(received_at)) > 86400000000) AS far_times,
       count(*) FILTER (level IS NULL OR level NOT IN ('INFO', 'WARN', 'ERROR')) AS bad_levels,
       count(*) FILTER (message IS NULL OR message = '') AS empty_messages,
       count(*) FILTER (response_time_ms IS NULL OR response_time_ms < 0) AS bad_latencies,
       count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 100 AND 599) AS bad_statuses,
       count(*) - count(DISTINCT row("timestamp", service, level, message, response_time_ms, status_code))
           AS repeats
FROM {{logs}}
GROUP BY service
