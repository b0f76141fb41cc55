SELECT table_name, count(DISTINCT row_key) FILTER (WHERE good) AS table_rows
FROM {{warehouse_verdicts}} WHERE table_name <> 'order_lines' GROUP BY table_name
UNION ALL
SELECT 'order_lines', count(*) FROM {{catalog_lines}}
