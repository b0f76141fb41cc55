SELECT DISTINCT order_datetime::DATE AS trading_day FROM order_lines
