SELECT service, CAST(row_number() OVER (PARTITION BY service ORDER BY errors DESC, pattern) AS INTEGER)
    AS place,
       pattern, errors, errors / sum(errors) OVER (PARTITION BY service) AS share, example_log_id
FROM (SELECT service, pattern, count(*) AS errors, min(log_id) AS example_log_id
      FROM {{error_patterns}} GROUP BY ALL)
QUALIFY place <= 3
