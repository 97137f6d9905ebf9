WITH batched AS (
    SELECT service, event_time, event_time > received_at + INTERVAL 20 SECOND AS is_early,
           CASE WHEN received_at < TIMESTAMP '2024-02-24 12:00:00' THEN 1
                WHEN received_at < TIMESTAMP '2024-02-29 12:00:00' THEN 2 ELSE 3 END AS batch_no
    FROM {{logs}}
), watermarks AS (
    -- A late row is older than one that was counted, so it may take part here.
    SELECT batch_no,
           max(max(event_time) FILTER (NOT is_early))
               OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 20 SECOND AS watermark
    FROM batched
    GROUP BY batch_no
), judged AS (
    SELECT batch_no, service,
           CASE WHEN event_time IS NULL THEN 'no_time'
                WHEN is_early THEN 'early'
                WHEN time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND <= watermark THEN 'late'
                ELSE 'counted' END AS fate
    FROM batched JOIN watermarks USING (batch_no)
)
SELECT batch_no, service, count(*) AS received,
       count(*) FILTER (fate = 'no_time') AS no_time, count(*) FILTER (fate = 'early') AS early,
       count(*) FILTER (fate = 'late') AS late, count(*) FILTER (fate = 'counted') AS counted
FROM judged
GROUP BY ALL
