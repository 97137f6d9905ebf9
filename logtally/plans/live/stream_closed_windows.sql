SELECT window_start, service, count(*) AS request_count, count(*) FILTER (level = 'ERROR') AS error_count
FROM (SELECT *, max(event_time) OVER () AS latest FROM {{timed_messages}})
WHERE window_start + INTERVAL 30 SECOND <= latest
GROUP BY ALL
