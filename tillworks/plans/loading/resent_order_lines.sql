SELECT DISTINCT line_order_id, file_name, line_no, list_filter([
    if(n.order_id IS DISTINCT FROM o.order_id, 'order_id', NULL),
    if(n.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
    if(n.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
    if(n.store_id IS DISTINCT FROM o.store_id, 'store_id', NULL),
    if(n.cashier_id IS DISTINCT FROM o.cashier_id, 'cashier_id', NULL),
    if(n.order_datetime IS DISTINCT FROM o.order_datetime, 'order_datetime', NULL),
    if(n.quantity IS DISTINCT FROM o.quantity, 'quantity', NULL),
    if(n.final_price IS DISTINCT FROM o.final_price, 'final_price', NULL),
    if(n.return_time IS DISTINCT FROM o.return_time, 'return_time', NULL),
    if(n.money_return IS DISTINCT FROM o.money_return, 'money_return', NULL)
], lambda name: name IS NOT NULL) AS differs_in
FROM {{load_order_files}} n JOIN order_lines o USING (line_order_id)
