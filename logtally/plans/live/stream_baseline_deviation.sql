WITH usual AS (
    SELECT service, count(*) AS usual_events, count(*) FILTER (level = 'ERROR') AS usual_errors
    FROM service_logs GROUP BY service
), minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start, service,
           count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors
    FROM {{timed_messages}}
    WHERE service IS NOT NULL
    GROUP BY ALL
)
SELECT minutes.*, usual_errors / usual_events AS baseline_share
FROM minutes LEFT JOIN usual USING (service)
WHERE errors > 10 AND (usual_events IS NULL OR errors * usual_events > 2 * usual_errors * events)
