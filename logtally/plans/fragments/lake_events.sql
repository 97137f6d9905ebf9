(
    -- The lake's lines that are not blank, decoded.
    SELECT body, {{log_fields}}
    FROM (SELECT {{json_object}} AS body
          FROM (SELECT line_text AS text FROM lake_lines WHERE trim(line_text, ' ') <> ''))
)
