SELECT 'both' AS counter, service, level, count(*) AS events FROM service_logs GROUP BY service, level
UNION ALL SELECT 'service', service, NULL, count(*) FROM service_logs GROUP BY service
UNION ALL SELECT 'level', NULL, level, count(*) FROM service_logs GROUP BY level
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM service_logs
