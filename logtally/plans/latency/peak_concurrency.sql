WITH requests AS (SELECT * FROM {{timed_logs}} WHERE response_time_ms > 0), changes AS (
    SELECT service, event_time - to_milliseconds(response_time_ms) AS instant, 1 AS change FROM requests
    UNION ALL SELECT service, event_time, -1 FROM requests
), heights AS (
    SELECT service, count(*) OVER (PARTITION BY service) // 2 AS requests,
           CAST(sum(change) OVER (PARTITION BY service ORDER BY instant) AS BIGINT) AS peak,
           instant AS peak_at
    FROM changes
)
SELECT * FROM heights QUALIFY row_number() OVER (PARTITION BY service ORDER BY peak DESC, peak_at) = 1
