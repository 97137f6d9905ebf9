SELECT event_date, service, len(latencies) AS timed,
       latencies[(50 * timed + 99) // 100] AS p50_ms, latencies[(95 * timed + 99) // 100] AS p95_ms,
       latencies[(99 * timed + 99) // 100] AS p99_ms, latencies[timed] AS max_ms
FROM (
    SELECT CAST(event_time AS DATE) AS event_date, service,
           list(response_time_ms ORDER BY response_time_ms) AS latencies
    FROM {{timed_logs}}
    WHERE response_time_ms >= 0
    GROUP BY ALL
)
