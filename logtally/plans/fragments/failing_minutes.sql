(
    SELECT service, date_trunc('minute', event_time) AS minute_start
    FROM {{timed_logs}}
    WHERE service IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (level = 'ERROR') > 10 AND 5 * count(*) FILTER (level = 'ERROR') > count(*)
)
