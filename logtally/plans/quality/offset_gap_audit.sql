SELECT partition_id, lag(msg_offset) OVER by_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing,
       lag(arrival) OVER by_offset AS before_time, arrival AS after_time
FROM (SELECT DISTINCT partition_id, msg_offset, timezone('UTC', broker_time) AS arrival FROM topic_messages)
WINDOW by_offset AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
