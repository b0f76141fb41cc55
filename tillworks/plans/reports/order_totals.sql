SELECT order_id, min(order_datetime) AS order_datetime, count(*) AS lines, count(DISTINCT product_id) AS products,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(quantity * final_price), 0)::DECIMAL(28, 2) AS line_total
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL GROUP BY order_id
