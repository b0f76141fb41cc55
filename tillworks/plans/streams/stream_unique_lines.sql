SELECT DISTINCT * FROM order_lines
