WITH messages AS (SELECT DISTINCT partition_id, msg_offset, service, level, event_time
                  FROM {{timed_messages}})
SELECT w.partition_id, w.msg_offset, w.service, w.event_time AS warning_time,
       count(*) AS errors, min(e.event_time) AS first_error
FROM messages w
JOIN messages e ON e.service = w.service AND e.event_time > w.event_time
    AND e.event_time <= w.event_time + INTERVAL 10 SECOND
WHERE w.level = 'WARN' AND e.level = 'ERROR'
GROUP BY ALL
