SELECT window_start, service, count(*) AS request_count, count(*) FILTER (level = 'ERROR') AS error_count
FROM (SELECT DISTINCT partition_id, msg_offset, window_start, service, level FROM {{timed_messages}})
GROUP BY ALL
