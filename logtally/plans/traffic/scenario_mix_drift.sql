WITH matches AS (
    SELECT log_id, min(scenario_id) AS scenario_id
    FROM service_logs l JOIN scenarios s ON s.service = l.service AND starts_with(l.message, s.message)
    GROUP BY log_id
), counted AS (
    SELECT scenario_id, service, action, count(log_id) AS events,
           CASE level WHEN 'INFO' THEN 60 WHEN 'WARN' THEN 25 WHEN 'ERROR' THEN 15 ELSE 10 END AS weight
    FROM scenarios LEFT JOIN matches USING (scenario_id)
    GROUP BY ALL
)
SELECT scenario_id, service, action, events,
       events / nullif(sum(events) OVER (PARTITION BY service), 0) AS observed_share,
       weight / sum(weight) OVER (PARTITION BY service) AS expected_share
FROM counted
