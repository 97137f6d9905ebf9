-- The column "timestamp" read as ISO 8601, in UTC.
timezone('UTC', try_cast(
    CASE
        WHEN regexp_full_match(trim("timestamp", ' '), '\d{4}-\d\d-\d\d')
            THEN trim("timestamp", ' ') || 'T00:00:00Z'
        WHEN regexp_full_match(trim("timestamp", ' '), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN trim("timestamp", ' ') || 'Z'
        WHEN regexp_full_match(trim("timestamp", ' '),
                               '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN trim("timestamp", ' ')
    END AS TIMESTAMPTZ))
