SELECT CAST(dense_rank() OVER (ORDER BY first_id) AS INTEGER) AS service_no, service,
       CAST(row_number() OVER (PARTITION BY service ORDER BY scenario_id) AS INTEGER) AS action_no,
       action, level, message AS label
FROM (SELECT *, min(scenario_id) OVER (PARTITION BY service) AS first_id FROM scenarios)
