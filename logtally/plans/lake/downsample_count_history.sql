SELECT index_name, service,
       time_bucket(to_seconds(bucket_seconds), window_start, TIMESTAMP '1970-01-01') AS bucket_start,
       bucket_seconds, count(*) AS windows, CAST(sum(request_count) AS BIGINT) AS request_count
FROM (
    SELECT *, CASE WHEN window_start < TIMESTAMP '2024-02-05' THEN 86400
                   WHEN window_start < TIMESTAMP '2024-02-12' THEN 3600 ELSE 10 END AS bucket_seconds
    FROM {{request_documents}}
    WHERE is_current
)
GROUP BY ALL
