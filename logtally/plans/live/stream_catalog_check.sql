WITH matched AS (
    SELECT *, (SELECT min(scenario_id) FROM scenarios s
               WHERE s.service = m.service AND starts_with(m.message, s.message)) AS scenario_id
    FROM {{messages}} m
), judged AS (
    SELECT m.service,
           CASE WHEN m.service IS NULL
               OR m.service NOT IN (SELECT service FROM scenarios) THEN 'unknown_service'
                WHEN m.scenario_id IS NULL THEN 'unknown_message'
                WHEN m.level IS DISTINCT FROM s.level THEN 'wrong_level'
                WHEN m.status_code IS DISTINCT FROM s.status_code THEN 'wrong_status'
                WHEN response_time_ms IS NULL OR response_time_ms < rt_min
                    OR response_time_ms > rt_max THEN 'odd_latency'
                ELSE 'ok' END AS verdict
    FROM matched m LEFT JOIN scenarios s ON s.scenario_id = m.scenario_id
)
SELECT service, verdict, count(*) AS events FROM judged GROUP BY ALL
