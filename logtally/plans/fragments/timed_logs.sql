(SELECT * FROM {{logs}} WHERE event_time IS NOT NULL)
