-- The earliest line of every order.
SELECT *, order_datetime::DATE AS order_date FROM order_lines WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_datetime, line_order_id) = 1
