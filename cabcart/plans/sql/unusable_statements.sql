-- The statements that are malformed or have no id, without the reasons given for them.
SELECT regexp_extract(line_text, '^INSERT INTO (products|reviews)', 1) AS table_name,
    line_id, line_text
FROM dump_lines
WHERE table_name <> ''
    AND line_id NOT IN (SELECT line_id FROM ({{dump_statements}}) WHERE id IS NOT NULL)
