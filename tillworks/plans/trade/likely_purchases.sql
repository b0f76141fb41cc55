WITH used AS (
    SELECT order_id, customer_id, product_id FROM order_lines SEMI JOIN products USING (product_id)
    WHERE quantity > 0 AND order_id IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM (SELECT DISTINCT order_id, product_id FROM used)
), rules AS (
    SELECT a.product_id AS because_of, b.product_id, count(*) / a.baskets AS confidence
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
    HAVING count(*) >= 5 AND 10 * count(*) >= a.baskets
       AND count(*) * (SELECT count(DISTINCT order_id) FROM used) >= 2 * a.baskets * b.baskets
), owned AS (
    SELECT DISTINCT customer_id, product_id FROM used SEMI JOIN shoppers USING (customer_id)
), candidates AS (
    SELECT customer_id, r.product_id, confidence, because_of FROM owned o JOIN rules r ON because_of = o.product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, r.product_id ORDER BY confidence DESC, because_of) = 1
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id))::INT AS pick_rank,
       product_id, confidence, because_of
FROM candidates ANTI JOIN owned USING (customer_id, product_id)
QUALIFY pick_rank <= 10
