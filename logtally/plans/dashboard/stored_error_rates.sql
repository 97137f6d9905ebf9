WITH e AS (SELECT window_start, service, sum(error_count) AS total FROM {{current_errors}} GROUP BY ALL),
     r AS (SELECT window_start, service, sum(request_count) AS total FROM {{current_requests}} GROUP BY ALL),
     windows AS (
    SELECT coalesce(e.window_start, r.window_start) AS window_start,
           coalesce(e.service, r.service) AS service,
           CAST(coalesce(e.total, 0) AS BIGINT) AS errors, CAST(coalesce(r.total, 0) AS BIGINT) AS events
    FROM e FULL JOIN r ON e.window_start = r.window_start AND e.service IS NOT DISTINCT FROM r.service
)
SELECT window_start, service, errors, events AS requests,
       CASE WHEN events > 0 THEN {{error_rate}} END AS error_rate,
       coalesce(error_rate > 20, false) AS alarm, errors > events AS inconsistent
FROM windows
