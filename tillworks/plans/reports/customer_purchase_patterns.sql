WITH lines AS (
    SELECT DISTINCT *, order_datetime::DATE AS visit FROM order_lines
), favourites AS (
    SELECT customer_id, store_id AS main_store FROM lines WHERE store_id IS NOT NULL GROUP BY customer_id, store_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, store_id) = 1
)
SELECT customer_id, recurring, membership, count(DISTINCT order_id) AS orders, count(DISTINCT visit) AS visit_days,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(quantity * final_price), 0)::DECIMAL(28, 2) AS spend,
       max(visit) AS last_visit, (max(visit) - min(visit)) / nullif(count(DISTINCT visit) - 1, 0) AS mean_gap_days,
       main_store
FROM shoppers LEFT JOIN lines USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, recurring, membership, main_store
