SELECT series, window_start, service, count(*) AS events
FROM {{series_messages}}
GROUP BY ALL
