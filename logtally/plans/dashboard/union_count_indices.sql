SELECT window_start, service, count(*) AS indices, CAST(sum(request_count) AS BIGINT) AS request_count
FROM {{current_requests}}
GROUP BY ALL
