WITH instants AS (
    SELECT service, event_time, count(*) AS errors,
           event_time > lag(event_time) OVER (PARTITION BY service ORDER BY event_time) + INTERVAL 30 SECOND
               AS opens
    FROM {{timed_messages}}
    WHERE level = 'ERROR'
    GROUP BY service, event_time
), bursts AS (
    SELECT service, min(event_time) AS first_error, max(event_time) AS last_error,
           CAST(sum(errors) AS BIGINT) AS errors
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service ORDER BY event_time) AS burst
          FROM instants)
    GROUP BY service, burst
)
SELECT *, {{status}} AS status FROM bursts
