SELECT CAST(event_time AS DATE) AS event_date, service, count(*) AS messages,
       count(*) FILTER (level = 'ERROR') AS errors,
       count(*) FILTER (broker_time >= TIMESTAMP '2024-03-04 18:00:00'
                        AND broker_time < TIMESTAMP '2024-03-05 06:00:00') AS repaired
FROM (SELECT DISTINCT * FROM {{messages}})
GROUP BY ALL
