WITH kept AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, window_start) AS bucket_start
    FROM {{current_errors}}
    WHERE window_start BETWEEN TIMESTAMP '2024-01-28 12:10:00' AND TIMESTAMP '2024-02-18'
)
SELECT bucket_start, count(doc_id) AS doc_count,
       CAST(coalesce(sum(error_count) FILTER (service IN {{charted_services}}), 0) AS BIGINT) AS errors
FROM generate_series(TIMESTAMP '2024-01-28 12:00:00', TIMESTAMP '2024-02-18', INTERVAL 30 MINUTE)
    AS axis(bucket_start)
LEFT JOIN kept USING (bucket_start)
GROUP BY ALL
