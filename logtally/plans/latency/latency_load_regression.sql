WITH points AS (
    SELECT service, date_trunc('minute', event_time), count(*) AS x, avg(response_time_ms) AS y
    FROM {{timed_logs}}
    WHERE response_time_ms >= 0
    GROUP BY ALL
), fitted AS (
    SELECT service, count(*) AS points,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS rise,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS base
    FROM points GROUP BY service
)
SELECT service, points, CASE WHEN abs(rise) <= 1e-6 THEN 0 ELSE rise END AS slope,
       CASE WHEN abs(base) <= 1e-6 THEN 0 ELSE base END AS intercept
FROM fitted
