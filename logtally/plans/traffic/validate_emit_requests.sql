WITH judged AS (
    SELECT request_id, burst_count, s.*,
           CASE WHEN coalesce(r.service, '') = '' THEN 'service_required'
                WHEN r.service NOT IN (SELECT service FROM scenarios) THEN 'unknown_service'
                WHEN r.action <> '' AND scenario_id IS NULL THEN 'unknown_action'
                ELSE 'accepted' END AS outcome
    FROM emit_requests r
    LEFT JOIN scenarios s ON s.service = nullif(r.service, '') AND s.action = nullif(r.action, '')
)
SELECT request_id, outcome,
       CASE outcome WHEN 'accepted' THEN 200 WHEN 'service_required' THEN 400 ELSE 500 END AS http_status,
       CASE WHEN outcome = 'accepted' THEN least(greatest(coalesce(burst_count, 1), 1), 1000)
            ELSE 0 END AS events,
       scenario_id, level, message, status_code
FROM judged
