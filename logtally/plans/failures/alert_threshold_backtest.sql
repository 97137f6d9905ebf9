WITH tickets AS (SELECT * FROM {{tickets}} WHERE service IS NOT NULL AND ended_at > started_at), loud AS (
    SELECT service, date_trunc('minute', event_time) AS minute_start, count(*) AS errors
    FROM {{timed_logs}}
    WHERE level = 'ERROR' AND service IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT loud.*, incident_id
    FROM loud JOIN tickets USING (service)
    WHERE minute_start < ended_at AND minute_start + INTERVAL 1 MINUTE > started_at
), counted AS (
    SELECT threshold,
           (SELECT count(*) FROM loud WHERE errors > threshold) AS alerts,
           (SELECT count(DISTINCT row(service, minute_start)) FROM matches WHERE errors > threshold)
               AS true_alerts,
           (SELECT count(DISTINCT incident_id) FROM matches WHERE errors > threshold) AS caught
    FROM unnest([0, 5, 10, 30, 100]) AS thresholds(threshold)
)
SELECT *, (SELECT count(*) FROM tickets) - caught AS missed FROM counted
