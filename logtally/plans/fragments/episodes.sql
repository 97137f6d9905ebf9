(
    -- Each longest run of a service's minutes with more than 10 errors.
    WITH loud AS (
        SELECT service, date_trunc('minute', event_time) AS minute_start, count(*) AS errors
        FROM {{timed_logs}}
        WHERE level = 'ERROR'
        GROUP BY ALL
        HAVING count(*) > 10
    )
    SELECT service, min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
           CAST(sum(errors) AS BIGINT) AS errors, max(errors) AS peak,
           CASE WHEN max(errors) > 30 THEN 'critical' ELSE 'warning' END AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY minute_start) AS minute_no FROM loud)
    GROUP BY service, minute_start - to_minutes(minute_no)
)
