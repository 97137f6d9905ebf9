SELECT series, strftime(m.window_start, '%Y-%m-%dT%H:%M:%S.000Z') AS window_start,
       strftime(m.window_start + INTERVAL 10 SECOND, '%Y-%m-%dT%H:%M:%S.000Z') AS window_end,
       service, count(*) AS events
FROM {{series_messages}} m
GROUP BY ALL
