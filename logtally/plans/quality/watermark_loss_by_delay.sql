WITH marked AS (
    SELECT service, window_start,
           max(event_time) OVER (ORDER BY time_bucket(INTERVAL 10 SECOND, broker_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS latest
    FROM {{timed_messages}}
)
SELECT delay_seconds, service, count(*) AS events,
       count(*) FILTER (window_start + INTERVAL 10 SECOND <= latest - to_seconds(delay_seconds)) AS lost
FROM (SELECT *, unnest([0, 20, 60, 300, 3600]) AS delay_seconds FROM marked)
GROUP BY ALL
