SELECT section, label, count(DISTINCT store_id) AS stores, count(product_id) AS products,
       count(DISTINCT product_name) AS product_names
FROM (
    SELECT unnest(['all', 'store', 'category']) AS section, unnest(['all', store_id, category]) AS label,
           store_id, product_id, product_name
    FROM products
    UNION ALL
    SELECT 'region', region, store_id, product_id, product_name FROM stores LEFT JOIN products USING (store_id)
    UNION ALL
    SELECT 'all', 'all', NULL, NULL, NULL
)
WHERE label IS NOT NULL GROUP BY section, label
