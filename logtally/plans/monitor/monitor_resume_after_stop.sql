WITH marked AS (
    SELECT *, max(event_time) FILTER (broker_time < TIMESTAMP '2024-03-05') OVER (PARTITION BY series)
              - INTERVAL 20 SECOND AS watermark
    FROM {{series_messages}}
)
SELECT series, window_start, service, count(*) AS events
FROM marked
WHERE broker_time < TIMESTAMP '2024-03-05' OR watermark IS NULL
    OR window_start + INTERVAL 10 SECOND > watermark
GROUP BY ALL
