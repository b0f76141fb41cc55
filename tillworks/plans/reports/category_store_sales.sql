WITH sales AS (
    SELECT l.store_id, coalesce(category, 'Unknown') AS category, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
           coalesce(sum(quantity * final_price), 0)::DECIMAL(28, 2) AS line_total
    FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN products USING (product_id)
    WHERE l.store_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, line_total / nullif(sum(line_total) OVER (PARTITION BY store_id), 0) AS store_share,
       row_number() OVER (PARTITION BY store_id ORDER BY line_total DESC, category)::INT AS store_rank
FROM sales
