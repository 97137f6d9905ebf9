(
    -- Each timed message once for every series that takes it.
    SELECT 'requests' AS series, * FROM {{timed_messages}}
    UNION ALL
    SELECT 'errors', * FROM {{timed_messages}} WHERE level = 'ERROR'
)
