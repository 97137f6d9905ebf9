SELECT partition_id, msg_offset, "timestamp", service, level, message, response_time_ms, status_code,
       event_time
FROM {{messages}}
