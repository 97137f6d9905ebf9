SELECT service, level, status_code, count(*) AS events, count(response_time_ms) AS timed,
       CAST(sum(response_time_ms) AS BIGINT) AS total_ms
FROM {{lake_events}}
GROUP BY ALL
