SELECT first(log_id ORDER BY received_at, log_id) AS first_log_id, service, level, message,
       min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS repeats
FROM (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY received_at, log_id)
              - row_number() OVER (PARTITION BY service, level, message ORDER BY received_at, log_id) AS run
    FROM {{logs}}
)
GROUP BY service, level, message, run
