SELECT hour_start, service, events, warnings, errors, {{error_rate}} AS error_rate, error_rate > 20 AS alarm,
       {{status}} AS status, mean_ms, max_ms
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, service, count(*) AS events,
           count(*) FILTER (level = 'WARN') AS warnings, count(*) FILTER (level = 'ERROR') AS errors,
           avg(response_time_ms) FILTER (response_time_ms >= 0) AS mean_ms,
           max(response_time_ms) FILTER (response_time_ms >= 0) AS max_ms
    FROM {{timed_logs}}
    GROUP BY ALL
)
