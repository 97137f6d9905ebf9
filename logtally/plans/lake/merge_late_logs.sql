SELECT CAST(event_time AS DATE) AS event_date, service, count(*) AS events,
       count(*) FILTER (level = 'ERROR') AS errors,
       max(response_time_ms) AS max_ms, min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN received_at < TIMESTAMP '2024-02-24 12:00:00' THEN 1
                   WHEN received_at < TIMESTAMP '2024-02-29 12:00:00' THEN 2 ELSE 3 END AS load_no
    FROM {{timed_logs}}
)
GROUP BY ALL
