(
    -- All error documents, marked as current or superseded.
    SELECT * REPLACE (timezone('UTC', window_start) AS window_start,
           timezone('UTC', window_end) AS window_end),
           doc_id = max(doc_id) OVER (PARTITION BY index_name, window_start, service) AS is_current
    FROM error_count_docs
)
