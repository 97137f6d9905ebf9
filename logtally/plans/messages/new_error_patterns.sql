WITH patterns AS {{error_patterns}}
SELECT service, pattern, min(received_at) AS first_seen, count(*) AS errors,
       pattern NOT IN (SELECT pattern FROM patterns WHERE received_at < TIMESTAMP '2024-03-01')
           AS new_everywhere
FROM patterns
GROUP BY service, pattern
HAVING first_seen >= TIMESTAMP '2024-03-01'
