-- Whether the warehouse accepts each row of its sources.
WITH too_long AS (SELECT table_name, row_key FROM {{text_widths}} WHERE length(value) > max_width),
good_stores AS (
    SELECT store_id AS id FROM stores WHERE store_id NOT IN (SELECT row_key FROM too_long WHERE table_name = 'stores')
), good_products AS (
    SELECT product_id AS id FROM products
    WHERE product_id NOT IN (SELECT row_key FROM too_long WHERE table_name = 'products')
      AND (rating IS NULL OR abs(rating) < 99.95) AND (store_id IS NULL OR store_id IN (FROM good_stores))
), judged AS (
    SELECT 'stores' AS table_name, store_id AS row_key, true AS sound FROM stores
    UNION ALL SELECT 'shoppers', customer_id, true FROM shoppers
    UNION ALL SELECT 'products', product_id, product_id IN (FROM good_products) FROM products
    UNION ALL SELECT 'employees', emp_id, (hourly_rate IS NULL OR abs(hourly_rate) < 99999999.995)
                                          AND (store_id IS NULL OR store_id IN (FROM good_stores)) FROM employees
    UNION ALL SELECT 'vendor_offers', vendor_unique_id, product_id IS NULL OR product_id IN (FROM good_products)
              FROM vendor_offers
    UNION ALL SELECT 'order_lines', line_order_id, product_id IS NULL OR product_id IN (FROM good_products)
              FROM order_lines
    UNION ALL SELECT 'restock_schedule', (row_number() OVER ())::VARCHAR,
                     restock_date IS NOT NULL AND prod_lookup_qty IS NOT NULL
                     AND (product_id IN (FROM good_products)) IS TRUE FROM restock_schedule
)
SELECT table_name, row_key,
       sound AND NOT EXISTS (FROM too_long t WHERE t.table_name = j.table_name AND t.row_key = j.row_key) AS good
FROM judged j
