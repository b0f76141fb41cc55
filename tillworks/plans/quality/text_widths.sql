-- Every value of a text column that has a declared width, with that width and its row's key.
SELECT 'stores' AS table_name, store_id AS row_key,
       unnest(['store_id', 'region', 'neighbourhood', 'store_size', 'parking_space']) AS column_name,
       unnest([store_id, region, neighbourhood, store_size, parking_space]) AS value,
       unnest([25, 7, 15, 6, 12]) AS max_width
FROM stores
UNION ALL
SELECT 'employees', emp_id,
       unnest(['emp_id', 'store_id', 'name', 'gender', 'ph_num', 'email', 'address', 'department', 'role']),
       unnest([emp_id, store_id, name, gender, ph_num, email, address, department, role]),
       unnest([25, 25, 35, 6, 16, 75, 100, 16, 24])
FROM employees
UNION ALL
SELECT 'products', product_id, unnest(['product_id', 'store_id', 'category', 'subcategory', 'product_name', 'variant']),
       unnest([product_id, store_id, category, subcategory, product_name, "variant"]), unnest([25, 25, 24, 28, 60, 59])
FROM products
UNION ALL
SELECT 'shoppers', customer_id, unnest(['customer_id', 'name', 'gender', 'phone_number', 'email', 'address',
       'recurring']),
       unnest([customer_id, name, gender, phone_number, email, address, recurring]),
       unnest([25, 50, 6, 16, 75, 100, 30])
FROM shoppers
UNION ALL
SELECT 'vendor_offers', vendor_unique_id, unnest(['vendor_unique_id', 'vendor_id', 'vendor_name', 'product_id']),
       unnest([vendor_unique_id, vendor_id, vendor_name, product_id]), unnest([25, 25, 50, 25])
FROM vendor_offers
UNION ALL
SELECT 'order_lines', line_order_id,
       unnest(['line_order_id', 'order_id', 'customer_id', 'product_id', 'store_id', 'cashier_id']),
       unnest([line_order_id, order_id, customer_id, product_id, store_id, cashier_id]), 25
FROM order_lines
