SELECT p.store_id, category, product_id, sum(quantity)::BIGINT AS units,
       sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY p.store_id, category) AS share
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) JOIN products p USING (product_id)
WHERE p.store_id IS NOT NULL AND category IS NOT NULL
GROUP BY p.store_id, category, product_id
QUALIFY row_number() OVER (PARTITION BY p.store_id, category ORDER BY sum(quantity) DESC, product_id) = 1
