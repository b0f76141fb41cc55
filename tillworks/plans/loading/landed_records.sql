-- Every data line with its fields, the names in its file's header, and whether the two fit each other.
WITH split AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*')
              THEN [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] END AS fields
    FROM landing_lines
)
SELECT l.file_name, l.line_no, l.line_text, l.fields, h.fields AS names,
       coalesce(len(l.fields) = len(h.fields), false) AS complete
FROM split l LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1
