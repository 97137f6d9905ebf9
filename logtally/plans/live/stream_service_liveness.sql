SELECT service, broker_time AS last_seen, level AS last_level,
       max(broker_time) FILTER (level = 'ERROR') OVER (PARTITION BY service) AS last_error,
       broker_time < max(broker_time) OVER () - INTERVAL 10 MINUTE AS silent
FROM {{messages}}
QUALIFY service IS NOT NULL
    AND row_number() OVER (PARTITION BY service ORDER BY broker_time DESC, partition_id DESC,
    msg_offset DESC) = 1
