SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'employees' AS table_name, 'store_id' AS column_name, store_id AS missing_value
    FROM employees ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'products', 'store_id', store_id FROM products ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'order_lines', 'store_id', store_id FROM order_lines ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'order_lines', 'product_id', product_id FROM order_lines ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'vendor_offers', 'product_id', product_id FROM vendor_offers ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'restock_schedule', 'product_id', product_id FROM restock_schedule ANTI JOIN products
              USING (product_id)
    UNION ALL SELECT 'stock_batches', 'product_id', product_id FROM stock_batches ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_lines', 'customer_id', customer_id FROM order_lines ANTI JOIN shoppers USING (customer_id)
    UNION ALL SELECT 'order_lines', 'cashier_id', cashier_id FROM order_lines ANTI JOIN employees ON emp_id = cashier_id
)
WHERE missing_value IS NOT NULL GROUP BY 1, 2, 3
