WITH lines AS (
    SELECT l.*, category, ['Winter', 'Spring', 'Summer', 'Fall'][month(order_date) % 12 // 3 + 1] AS season,
           (SELECT first(m.season ORDER BY entry_no) FROM master_catalogue m
            WHERE m.category = p.category AND m.season IS NOT NULL) AS own_season
    FROM {{priced_lines}} l JOIN products p USING (product_id)
    WHERE quantity > 0 AND unit_price IS NOT NULL
), leaning AS (
    SELECT *, quantity * if(own_season = season, season_weight / if(season IN ('Winter', 'Summer'), 1.75, 1.5), 1)
                  AS wanted
    FROM lines, (SELECT unnest([1.00, 1.50, 1.75, 2.00])::DECIMAL(3, 2) AS season_weight)
), shifted AS (
    SELECT *, wanted * sum(quantity) OVER that_day / sum(wanted) OVER that_day AS sold
    FROM leaning WINDOW that_day AS (PARTITION BY season_weight, store_id, order_date)
)
SELECT season_weight, season, coalesce(category, 'Unknown') AS category, sum(sold) AS units,
       sum(sold * unit_price) AS sales, sum(sold * (unit_price - cost_price)) AS margin,
       sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS base_sales
FROM shifted GROUP BY 1, 2, 3
