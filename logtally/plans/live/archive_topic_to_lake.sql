SELECT partition_id, msg_offset, CAST(event_time AS DATE) AS event_date,
       "timestamp", service, level, message, response_time_ms, status_code
FROM {{messages}}
