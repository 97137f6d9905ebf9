SELECT CAST(event_time AS DATE) AS event_date, service, count(*) AS events,
       count(*) FILTER (level = 'ERROR') AS errors,
       min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(coalesce(sum(length(message)), 0) AS BIGINT) AS message_chars
FROM (SELECT *, {{event_time}} AS event_time FROM {{lake_events}} WHERE body IS NOT NULL)
GROUP BY ALL
