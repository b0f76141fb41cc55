SELECT line_order_id, order_id, customer_id, product_id, store_id, cashier_id, order_datetime, quantity, final_price,
       return_time, money_return, file_name, line_no
FROM {{order_records}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY line_order_id ORDER BY file_name, line_no) = 1
