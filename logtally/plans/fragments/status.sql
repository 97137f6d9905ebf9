CASE WHEN errors > 30 THEN 'critical' WHEN errors > 10 THEN 'warning' ELSE 'normal' END
