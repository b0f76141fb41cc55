WITH rated AS (
    SELECT product_id, [store_id, category, subcategory, product_name] AS family,
           rating::VARCHAR::DECIMAL(3, 2) AS given
    FROM products WHERE rating BETWEEN 1 AND 5
), based AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS variants,
           first(given) OVER (PARTITION BY family ORDER BY product_id) AS base_rating,
           row_number() OVER (PARTITION BY family ORDER BY product_id) AS place
    FROM rated
), limited AS (
    SELECT *, CASE WHEN place < variants THEN least(greatest(given, base_rating - 0.3), base_rating + 0.3) END AS near
    FROM based
)
SELECT product_id, variants, base_rating,
       coalesce(near, least(5, greatest(0, base_rating * variants - coalesce(sum(near) OVER (PARTITION BY family), 0))))
           ::DECIMAL(3, 2) AS balanced_rating
FROM limited
