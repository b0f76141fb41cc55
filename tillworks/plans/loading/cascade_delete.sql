WITH closed AS (SELECT store_id FROM stores WHERE category = 'Low'),
delisted AS (SELECT product_id FROM products WHERE store_id IN (FROM closed)),
marked AS (
    SELECT 'stores' AS table_name, category = 'Low' AS gone FROM stores
    UNION ALL SELECT 'employees', store_id IN (FROM closed) FROM employees
    UNION ALL SELECT 'products', store_id IN (FROM closed) FROM products
    UNION ALL SELECT 'restock_schedule', product_id IN (FROM delisted) FROM restock_schedule
    UNION ALL SELECT 'vendor_offers', product_id IN (FROM delisted) FROM vendor_offers
    UNION ALL SELECT 'order_lines', product_id IN (FROM delisted) FROM order_lines
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_deleted,
       count(*) FILTER (WHERE gone IS NOT TRUE) AS rows_after
FROM marked GROUP BY table_name
