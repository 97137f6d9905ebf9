SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT service, lag(event_time) OVER (PARTITION BY service ORDER BY event_time) AS gap_start,
           event_time AS gap_end
    FROM {{timed_logs}}
    WHERE service IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(received_at)) <= 86400000000
)
WHERE gap_end > gap_start + INTERVAL 15 MINUTE
