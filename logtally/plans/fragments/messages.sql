(
    -- The topic's rows, decoded, with their event time, which may be null.
    SELECT *, {{event_time}} AS event_time
    FROM (
        SELECT * REPLACE (timezone('UTC', broker_time) AS broker_time), {{log_fields}}
        FROM (SELECT *, {{json_object}} AS body
              FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages))
    )
)
