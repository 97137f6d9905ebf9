SELECT CAST(event_time AS DATE) AS event_date, service,
       CAST(row_number() OVER (PARTITION BY event_date, service ORDER BY response_time_ms DESC, log_id)
           AS INTEGER) AS place,
       log_id, response_time_ms, level, message, status_code
FROM {{timed_logs}}
WHERE response_time_ms >= 0
QUALIFY place <= 5
