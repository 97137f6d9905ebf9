(
    SELECT *, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern
    FROM {{logs}}
    WHERE level = 'ERROR' AND message IS NOT NULL
)
