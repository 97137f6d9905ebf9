SELECT *, {{status}} AS status
FROM (
    SELECT service, date_trunc('hour', window_start) AS bucket_start,
           CAST(sum(error_count) AS BIGINT) AS errors
    FROM {{current_errors}}
    WHERE window_start BETWEEN TIMESTAMP '2024-01-30' AND TIMESTAMP '2024-02-18'
        AND service IN {{charted_services}}
    GROUP BY ALL
)
