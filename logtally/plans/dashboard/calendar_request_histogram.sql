SELECT grain, CAST(date_trunc(grain, window_start) AS DATE) AS bucket_date, service, count(*) AS doc_count,
       CAST(sum(request_count) AS BIGINT) AS requests, CAST(max(request_count) AS BIGINT) AS peak
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {{current_requests}})
GROUP BY ALL
