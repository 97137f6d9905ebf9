WITH buckets AS (
    SELECT bucket_start, service, count(*) AS doc_count, CAST(sum(error_count) AS BIGINT) AS total_errors,
           CAST(sum(count(*)) OVER (PARTITION BY bucket_start) AS BIGINT) AS bucket_docs
    FROM (SELECT *, time_bucket(INTERVAL 1 DAY, window_start) AS bucket_start FROM {{current_errors}})
    GROUP BY bucket_start, service
)
SELECT bucket_start, CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY doc_count DESC, service)
    AS INTEGER) AS place,
       service, doc_count, total_errors, bucket_docs
FROM buckets
WHERE service IS NOT NULL
QUALIFY place <= 10
