SELECT *, {{status}} AS status
FROM (SELECT window_start, service, count(*) AS errors
      FROM {{timed_messages}} WHERE level = 'ERROR' GROUP BY ALL)
WHERE errors > 10
