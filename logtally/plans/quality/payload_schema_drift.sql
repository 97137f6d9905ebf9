SELECT entry.key AS member,
       CASE entry.type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                       WHEN 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       entry.key IN ('timestamp', 'service', 'level', 'message', 'response_time_ms', 'status_code')
           AS declared
FROM {{messages}} m, LATERAL json_each(m.body) AS entry
GROUP BY ALL
