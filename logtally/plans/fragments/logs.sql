(
    -- The stored logs with their event time, which may be null.
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at), {{event_time}} AS event_time
    FROM service_logs
)
