SELECT CAST(received_at AS DATE) AS received_date, service,
       count(*) FILTER (received_at >= cutoff) AS kept, count(*) FILTER (received_at < cutoff) AS removed
FROM (
    SELECT *, CASE WHEN level = 'ERROR' THEN TIMESTAMP '2024-02-23 12:00:00'
                   ELSE TIMESTAMP '2024-02-28 12:00:00' END AS cutoff
    FROM {{logs}}
)
GROUP BY ALL
