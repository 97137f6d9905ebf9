WITH views AS (
    SELECT *, CASE WHEN interval_seconds > 0 THEN interval_seconds ELSE coalesce((
               SELECT min(width)
               FROM unnest([10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800]) AS widths(width)
               WHERE width >= (epoch_us(range_end) - epoch_us(range_start)) / 50e6
           ), 2592000) END AS bucket_seconds
    FROM dashboard_views
), buckets AS (
    SELECT view_id, bucket_seconds,
           time_bucket(to_seconds(bucket_seconds), window_start, TIMESTAMP '1970-01-01') AS bucket_start,
           service, CAST(sum(error_count) AS BIGINT) AS errors
    FROM views JOIN {{current_errors}}
      ON window_start BETWEEN timezone('UTC', range_start) AND timezone('UTC', range_end)
    WHERE service IS NOT NULL
      AND (services IS NULL OR list_contains(services, service))
      AND (min_error_count IS NULL OR error_count >= min_error_count)
    GROUP BY ALL
)
SELECT *, {{status}} AS status FROM buckets
