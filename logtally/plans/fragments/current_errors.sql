(SELECT * FROM {{error_documents}} WHERE is_current AND starts_with(index_name, 'error-counts'))
