SELECT log_id, event_time, service, message, response_time_ms, status_code
FROM (SELECT *, translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM {{timed_logs}})
WHERE level = 'ERROR'
  AND event_time BETWEEN TIMESTAMP '2024-02-22' AND TIMESTAMP '2024-03-02'
  AND (contains(folded, 'deadline') OR contains(folded, 'no peer'))
