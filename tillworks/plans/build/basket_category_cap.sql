WITH lines AS (
    SELECT DISTINCT line_order_id, order_id, category, order_datetime, quantity
    FROM order_lines LEFT JOIN products USING (product_id)
)
SELECT line_order_id, order_id, category, 'quantity' AS reason, NULL::INT AS occurrence FROM lines WHERE quantity > 70
UNION ALL
SELECT line_order_id, order_id, category, 'category',
       row_number() OVER (PARTITION BY order_id, category ORDER BY order_datetime, line_order_id)::INT AS occurrence
FROM lines WHERE quantity <= 70 AND order_id IS NOT NULL AND category IS NOT NULL
QUALIFY occurrence > 3
