SELECT partition_id, msg_offset, service, level, event_time,
       max(event_time) FILTER (broker_time < TIMESTAMP '2024-03-05') OVER () - INTERVAL 20 SECOND AS watermark
FROM {{timed_messages}}
QUALIFY broker_time >= TIMESTAMP '2024-03-05' AND window_start + INTERVAL 10 SECOND <= watermark
