SELECT *, events / sum(events) OVER (PARTITION BY event_date, service) AS share
FROM (
    SELECT CAST(event_time AS DATE) AS event_date, service,
           CASE WHEN status_code IS NULL THEN 'missing'
                WHEN status_code BETWEEN 100 AND 599 THEN concat(status_code // 100, 'xx')
                ELSE 'other' END AS status_class,
           count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors
    FROM {{timed_logs}}
    GROUP BY ALL
)
