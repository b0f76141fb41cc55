-- The distinct order lines, and the landed lines that are new to them.
SELECT DISTINCT *, false AS inserted FROM order_lines
UNION ALL
SELECT * EXCLUDE (file_name, line_no), true FROM {{load_order_files}}
WHERE line_order_id NOT IN (SELECT line_order_id FROM order_lines)
