SELECT partition_id, msg_offset,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN service IS NULL OR service = '' THEN 'no_service'
            WHEN level IS NULL OR level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'bad_level'
            WHEN response_time_ms IS NULL OR response_time_ms < 0 THEN 'bad_latency'
            WHEN status_code IS NULL OR status_code NOT BETWEEN 100 AND 599 THEN 'bad_status' END AS reason,
       octet_length(payload) AS payload_bytes
FROM {{messages}}
WHERE reason IS NOT NULL
