SELECT *, {{status}} AS status
FROM (
    SELECT service, date_trunc('hour', window_start) AS bucket_start, count(*) AS errors
    FROM {{timed_messages}}
    WHERE level = 'ERROR' AND service IN {{charted_services}}
      AND window_start BETWEEN TIMESTAMP '2024-03-04' AND TIMESTAMP '2024-03-06'
    GROUP BY ALL
)
