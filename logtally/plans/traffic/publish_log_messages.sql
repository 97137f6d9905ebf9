SELECT log_id,
       CAST(json_object('timestamp', strftime(event_time, '%Y-%m-%dT%H:%M:%S'), 'service', service, 'level',
       level,
                        'message', message, 'response_time_ms', response_time_ms, 'status_code', status_code)
            AS VARCHAR) AS payload
FROM {{logs}}
