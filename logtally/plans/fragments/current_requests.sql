(SELECT * FROM {{request_documents}} WHERE is_current AND starts_with(index_name, 'request-counts'))
