SELECT incident_id, count(log_id) AS events, count(*) FILTER (level = 'ERROR') AS errors,
       min(event_time) FILTER (level = 'ERROR') AS first_error, max(response_time_ms) AS max_ms
FROM {{tickets}} t
LEFT JOIN {{timed_logs}} l ON l.service = t.service AND event_time >= started_at AND event_time < ended_at
GROUP BY incident_id
