SELECT CAST(row_number() OVER (ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC) AS INTEGER)
    AS place,
       partition_id, msg_offset, "timestamp", service, level, message, response_time_ms, status_code
FROM (SELECT DISTINCT * FROM {{messages}})
QUALIFY place <= 50
