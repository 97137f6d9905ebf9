WITH sent AS (
    SELECT DISTINCT partition_id, msg_offset, broker_time, text
    FROM {{messages}}
    WHERE body IS NOT NULL AND NOT contains(text, chr(10))
), stored AS (SELECT line_text AS text, count(*) AS copies FROM lake_lines GROUP BY ALL)
SELECT partition_id, msg_offset, broker_time, count(*) OVER (PARTITION BY text) AS in_topic,
       coalesce(copies, 0) AS in_lake
FROM sent LEFT JOIN stored USING (text)
QUALIFY row_number() OVER (PARTITION BY text ORDER BY broker_time, partition_id, msg_offset) > in_lake
