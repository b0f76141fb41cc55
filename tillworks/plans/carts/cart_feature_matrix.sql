WITH complete AS (
    SELECT * FROM cart_visits
    WHERE family_size IS NOT NULL AND store_location IS NOT NULL AND discount_flag IS NOT NULL AND holiday IS NOT NULL
), features AS (
    SELECT 1 AS block, '' AS level UNION SELECT 2, ''
    UNION SELECT 3, store_location FROM complete WHERE store_location > (SELECT min(store_location) FROM complete)
    UNION SELECT 4, holiday FROM complete WHERE holiday > (SELECT min(holiday) FROM complete)
), cells AS (
    SELECT visit_id, cart_size, block, level,
           [family_size, discount_flag, (store_location = level)::INT, (holiday = level)::INT][block] AS x
    FROM complete, features
), scored AS (
    SELECT *, coalesce((x - avg(x) OVER feature) / nullif(stddev_pop(x) OVER feature, 0), 0) AS z
    FROM cells WINDOW feature AS (PARTITION BY block, level)
)
SELECT visit_id, list(x ORDER BY block, level) AS encoded, list(z ORDER BY block, level) AS scaled, cart_size
FROM scored GROUP BY visit_id, cart_size
