SELECT *, sum(events) OVER (PARTITION BY service, level ORDER BY band_ms)
          / sum(events) OVER (PARTITION BY service, level) AS cumulative_share
FROM (
    SELECT service, level,
           CAST(CASE WHEN response_time_ms = 0 THEN 0
                     ELSE pow(2, length(bin(response_time_ms)) - 1) END AS INTEGER) AS band_ms,
           count(*) AS events
    FROM service_logs
    WHERE response_time_ms >= 0
    GROUP BY ALL
)
