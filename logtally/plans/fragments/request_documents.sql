(
    -- All request documents, marked as current or superseded.
    SELECT * REPLACE (timezone('UTC', window_start) AS window_start),
           doc_id = max(doc_id) OVER (PARTITION BY index_name, window_start, service) AS is_current
    FROM request_count_docs
)
