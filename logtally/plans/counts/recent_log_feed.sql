SELECT CAST(row_number() OVER (ORDER BY received_at DESC, log_id DESC) AS INTEGER) AS place, log_id,
       coalesce(split_part("timestamp", 'T', 2), '') AS time_of_day, level, service, message,
       concat(response_time_ms, 'ms') AS latency, status_code
FROM service_logs
QUALIFY place <= 50
