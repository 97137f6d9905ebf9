-- The six log fields of the JSON object in "body".
body ->> 'timestamp' AS "timestamp",
body ->> 'service' AS service,
body ->> 'level' AS level,
body ->> 'message' AS message,
CASE WHEN json_type(body, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(body ->> 'response_time_ms' AS INTEGER) END AS response_time_ms,
CASE WHEN json_type(body, '$.status_code') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(body ->> 'status_code' AS INTEGER) END AS status_code
