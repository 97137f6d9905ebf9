SELECT message, count(*) AS events, CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM service_logs
WHERE message IS NOT NULL
GROUP BY message
QUALIFY events >= total * CAST(0.003 AS DOUBLE)
