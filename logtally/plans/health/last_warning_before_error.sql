WITH logs AS {{timed_logs}}
SELECT e.log_id, e.service, e.event_time, w.log_id AS warning_log_id, w.event_time AS warning_time,
       w.message AS warning_message
FROM (SELECT * FROM logs WHERE level = 'ERROR') e
LEFT JOIN (SELECT * FROM logs WHERE level = 'WARN') w
  ON w.service = e.service AND w.event_time BETWEEN e.event_time - INTERVAL 300 SECOND AND e.event_time
QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY w.event_time DESC, w.log_id DESC) = 1
