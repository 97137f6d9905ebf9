WITH days AS (
    SELECT service, CAST(event_time AS DATE) AS event_date, count(*) AS events,
           count(*) FILTER (level = 'ERROR') AS errors
    FROM {{timed_logs}}
    GROUP BY ALL
), running AS (
    SELECT *, CAST(sum(events) OVER this_month AS BIGINT) AS month_events,
           CAST(sum(errors) OVER this_month AS BIGINT) AS month_errors
    FROM days
    WINDOW this_month AS (PARTITION BY service, date_trunc('month', event_date) ORDER BY event_date)
)
SELECT *, 5 * month_errors / month_events AS budget_used, 5 * month_errors > month_events AS exhausted
FROM running
