WITH judged AS (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
           reason IS NOT NULL OR row_number() OVER (PARTITION BY file_name, reason,
               line_order_id ORDER BY line_no) > 1 AS bad
    FROM {{order_records}}
), files AS (
    SELECT file_name, count(line_no) AS data_lines, min(line_no) FILTER (WHERE bad) AS first_bad_line,
           coalesce((min(place) FILTER (WHERE bad) - 1) // 50000 * 50000, count(line_no)) AS rows_committed
    FROM (SELECT DISTINCT file_name FROM landing_lines WHERE starts_with(file_name, 'orders/'))
    LEFT JOIN judged USING (file_name) GROUP BY file_name
)
SELECT file_name, data_lines, rows_committed, (rows_committed + 49999) // 50000 AS batches_committed, first_bad_line,
       CASE WHEN first_bad_line IS NULL THEN 'complete' ELSE 'stopped' END AS status
FROM files
