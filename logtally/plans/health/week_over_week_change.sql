WITH hourly AS (
    SELECT service, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
           count(*) FILTER (level = 'ERROR') AS errors
    FROM {{timed_logs}}
    GROUP BY ALL
)
SELECT h.*, coalesce(p.events, 0) AS prior_events, coalesce(p.errors, 0) AS prior_errors,
       h.events / p.events AS traffic_ratio
FROM hourly h
LEFT JOIN hourly p ON p.service IS NOT DISTINCT
    FROM h.service AND p.hour_start = h.hour_start - INTERVAL 168 HOUR
