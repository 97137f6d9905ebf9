SELECT *, {{error_rate}} AS error_rate, error_rate > 20 AS alarm
FROM (SELECT service, count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors
      FROM service_logs GROUP BY service)
