(
    -- The decoded rows that have an event time, with the start of its 10-second window.
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) AS window_start
    FROM {{messages}}
    WHERE event_time IS NOT NULL
)
