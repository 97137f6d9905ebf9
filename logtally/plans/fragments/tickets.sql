(
    -- The incidents, with an open one lasting for ever.
    SELECT incident_id, service, timezone('UTC', started_at) AS started_at,
           coalesce(timezone('UTC', ended_at), TIMESTAMP '9999-12-31 23:59:59.999999') AS ended_at
    FROM incidents
)
