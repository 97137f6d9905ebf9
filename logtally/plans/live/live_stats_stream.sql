WITH messages AS {{messages}}
SELECT 'total' AS counter, CAST(NULL AS VARCHAR) AS name, events,
       CASE WHEN events > 0 THEN {{error_rate}} ELSE 0 END AS error_rate, error_rate > 20 AS alarm
FROM (SELECT count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors FROM messages)
UNION ALL SELECT 'service', service, count(*), NULL, NULL FROM messages GROUP BY service
UNION ALL SELECT 'level', level, count(*), NULL, NULL FROM messages GROUP BY level
