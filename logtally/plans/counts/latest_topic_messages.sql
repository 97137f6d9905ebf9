SELECT CAST(row_number() OVER newest AS INTEGER) AS place,
       partition_id, msg_offset, broker_time, text AS payload
FROM {{messages}}
WINDOW newest AS (ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC)
QUALIFY place <= 5
