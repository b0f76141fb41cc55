-- Every line that asks for units, with its product's demand up to and including it.
SELECT line_order_id, product_id, order_datetime, quantity,
       (sum(quantity) OVER (PARTITION BY product_id ORDER BY order_datetime, line_order_id))::BIGINT AS demand_to
FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity > 0 AND product_id IS NOT NULL
