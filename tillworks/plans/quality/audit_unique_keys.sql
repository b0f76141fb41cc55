WITH keyed AS (
    SELECT 'stores' AS table_name, 'store_id' AS column_name, store_id AS key_value, to_json(t) AS whole FROM stores t
    UNION ALL SELECT 'employees', 'emp_id', emp_id, to_json(t) FROM employees t
    UNION ALL SELECT 'products', 'product_id', product_id, to_json(t) FROM products t
    UNION ALL SELECT 'vendor_offers', 'vendor_unique_id', vendor_unique_id, to_json(t) FROM vendor_offers t
    UNION ALL SELECT 'order_lines', 'line_order_id', line_order_id, to_json(t) FROM order_lines t
    UNION ALL SELECT 'shoppers', unnest(['customer_id', 'phone_number', 'email', 'address']),
                     unnest([customer_id, phone_number, email, address]), to_json(t) FROM shoppers t
    UNION ALL SELECT 'calendar_events', 'event_date', event_date::VARCHAR, to_json(t) FROM calendar_events t
              WHERE kind = 'discount'
)
SELECT table_name, column_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
