SELECT series, window_start, service, count(*) AS events
FROM {{series_messages}}
WHERE broker_time >= TIMESTAMP '2024-03-05'
GROUP BY ALL
