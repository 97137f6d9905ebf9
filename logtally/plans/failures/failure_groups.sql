WITH RECURSIVE failing AS (
    SELECT *, count(*) OVER (PARTITION BY service) AS total FROM {{failing_minutes}}
), links AS (
    SELECT a.service AS here, b.service AS there
    FROM failing a JOIN failing b USING (minute_start)
    GROUP BY a.service, b.service, a.total, b.total
    HAVING 10 * count(*) >= a.total + b.total - count(*)
), reach(service, failing_minutes, member) AS (
    SELECT service, total, service FROM failing
    UNION
    SELECT service, failing_minutes, there FROM reach JOIN links ON here = member
)
SELECT service, failing_minutes, min(member) AS group_name, count(DISTINCT member) AS group_size
FROM reach GROUP BY ALL
