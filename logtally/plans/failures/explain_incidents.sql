WITH taken AS (
    SELECT event_time, service, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern,
           count(*) OVER () AS total, count(*) OVER (PARTITION BY service, pattern) AS usual
    FROM {{timed_logs}}
    WHERE message IS NOT NULL
), during AS (
    SELECT incident_id, taken.service, pattern, total, usual, count(*) AS events,
           sum(count(*)) OVER (PARTITION BY incident_id) AS in_span
    FROM taken JOIN {{tickets}} AS ticket ON event_time >= started_at AND event_time < ended_at
    GROUP BY incident_id, taken.service, pattern, total, usual
)
SELECT incident_id,
       CAST(row_number() OVER (PARTITION BY incident_id
                               ORDER BY events * total - usual * in_span DESC, service NULLS LAST, pattern)
            AS INTEGER) AS place,
       service, pattern, events, usual * in_span / total AS expected
FROM during
WHERE events * total > usual * in_span
QUALIFY place <= 5
