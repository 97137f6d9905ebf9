SELECT *, {{error_rate}} AS error_rate, error_rate > 20 AS alarm
FROM (
    SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start, service,
           count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors
    FROM (SELECT event_time, service, level, unnest(range(5)) AS back FROM {{timed_messages}})
    GROUP BY ALL
)
