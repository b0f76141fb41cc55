-- The order lines that the warehouse accepts, and the landed lines that are new to it and valid for its products.
WITH accepted AS MATERIALIZED (SELECT DISTINCT table_name, row_key FROM {{warehouse_verdicts}} WHERE good),
loaded AS MATERIALIZED (
    SELECT DISTINCT * FROM order_lines
    WHERE line_order_id IN (SELECT row_key FROM accepted WHERE table_name = 'order_lines')
)
SELECT * FROM loaded
UNION ALL
SELECT * EXCLUDE (file_name, line_no)
FROM (
    WITH products AS (SELECT row_key AS product_id FROM accepted WHERE table_name = 'products')
    FROM {{load_order_files}}
)
WHERE line_order_id NOT IN (SELECT line_order_id FROM loaded)
