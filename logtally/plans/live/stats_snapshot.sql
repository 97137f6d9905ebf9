WITH decoded AS (SELECT * FROM {{messages}})
SELECT section, CAST(place AS INTEGER) AS place, events,
       "timestamp", service, level, message, response_time_ms, status_code
FROM (
    SELECT 'total' AS section, 1 AS place, count(*) AS events FROM decoded
    UNION ALL BY NAME
    SELECT 'service' AS section, row_number() OVER (ORDER BY service NULLS LAST) AS place, count(*) AS events, service
    FROM decoded GROUP BY service
    UNION ALL BY NAME
    SELECT 'level' AS section, row_number() OVER (ORDER BY level NULLS LAST) AS place, count(*) AS events, level
    FROM decoded GROUP BY level
    UNION ALL BY NAME
    SELECT 'recent' AS section,
           row_number() OVER (ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC) AS place,
           "timestamp", service, level, message, response_time_ms, status_code
    FROM (SELECT DISTINCT * FROM decoded)
    QUALIFY place <= 50
)
