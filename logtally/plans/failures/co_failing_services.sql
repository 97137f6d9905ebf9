WITH failing AS (SELECT *, count(*) OVER (PARTITION BY service) AS total FROM {{failing_minutes}})
SELECT a.service AS service_a, b.service AS service_b, count(*) AS shared_minutes,
       a.total AS minutes_a, b.total AS minutes_b, count(*) / (a.total + b.total - count(*)) AS overlap
FROM failing a JOIN failing b ON a.minute_start = b.minute_start AND a.service < b.service
GROUP BY a.service, b.service, a.total, b.total
