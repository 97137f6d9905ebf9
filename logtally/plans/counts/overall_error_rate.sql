SELECT *, CASE WHEN events > 0 THEN {{error_rate}} ELSE 0 END AS error_rate, error_rate > 20 AS alarm
FROM (SELECT count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors FROM service_logs)
