-- The column "text" as JSON if it is one object, else null.
CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN CAST(text AS JSON) END END
