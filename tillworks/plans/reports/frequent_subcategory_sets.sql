WITH RECURSIVE bought AS (
    SELECT DISTINCT order_id, subcategory FROM order_lines JOIN products USING (product_id)
    WHERE quantity > 0 AND order_id IS NOT NULL AND subcategory IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM bought
), found AS (
    SELECT order_id, [subcategory] AS subcategories FROM bought
    QUALIFY count(*) OVER (PARTITION BY subcategory) >= (SELECT greatest(5, n / 500) FROM total)
    UNION ALL
    SELECT f.order_id, list_append(f.subcategories, b.subcategory)
    FROM found f JOIN bought b ON b.order_id = f.order_id AND b.subcategory > f.subcategories[-1]
    QUALIFY count(*) OVER (PARTITION BY f.subcategories, b.subcategory) >= (SELECT greatest(5, n / 500) FROM total)
)
SELECT subcategories, len(subcategories)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM found GROUP BY subcategories
