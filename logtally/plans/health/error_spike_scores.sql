WITH hourly AS (
    SELECT service, date_trunc('hour', event_time) AS hour_start, count(*) AS errors
    FROM {{timed_logs}}
    WHERE level = 'ERROR'
    GROUP BY ALL
), baselines AS (
    SELECT h.service, h.hour_start, h.errors,
           avg(coalesce(p.errors, 0)) AS baseline_mean,
           stddev_pop(coalesce(p.errors, 0)) AS baseline_deviation
    FROM (SELECT *, unnest(range(1, 25)) AS back FROM hourly) h
    LEFT JOIN hourly p ON p.service IS NOT DISTINCT
        FROM h.service AND p.hour_start = h.hour_start - to_hours(back)
    GROUP BY ALL
)
SELECT *, (errors - baseline_mean) / greatest(baseline_deviation, 1) AS score FROM baselines
