WITH candidates AS (
    SELECT p.store_id, product_id, count(*) AS weight, sum(count(*)) OVER (PARTITION BY p.store_id) AS total,
           sum(count(*)) OVER (PARTITION BY p.store_id ORDER BY product_id) AS upto
    FROM products p JOIN order_lines USING (product_id) GROUP BY p.store_id, product_id
), baskets AS (
    SELECT order_id, min(store_id) AS store_id, ('0x' || left(md5(order_id), 15))::BIGINT AS draw
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, b.store_id, product_id, weight / total AS probability
FROM baskets b LEFT JOIN candidates c ON c.store_id = b.store_id AND draw % total BETWEEN upto - weight AND upto - 1
