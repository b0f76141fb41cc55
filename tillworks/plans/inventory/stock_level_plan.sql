WITH days AS (
    SELECT DISTINCT order_datetime::DATE AS sold_on, coalesce(day_type, 'normal') AS day_type
    FROM order_lines LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
), sales AS (
    SELECT product_id, order_datetime::DATE AS sold_on, sum(quantity) AS sold
    FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) GROUP BY ALL
), daily AS (
    SELECT product_id, day_type, coalesce(sold, 0) AS demand, count(*) OVER (PARTITION BY product_id, day_type) AS d,
           count(*) OVER (PARTITION BY product_id, day_type ORDER BY coalesce(sold, 0)) AS covered,
           CASE WHEN shelf_life < 6 THEN [3, 110] WHEN shelf_life <= 12 THEN [6, 108] WHEN shelf_life <= 30 THEN [15, 110]
                WHEN shelf_life <= 90 THEN [30, 112] ELSE [90, 115] END AS policy
    FROM products CROSS JOIN days LEFT JOIN sales USING (product_id, sold_on)
), levels AS (
    SELECT product_id, day_type, policy[1] AS period_days,
           (min(demand) FILTER (100 * covered >= 95 * d))::BIGINT AS threshold,
           (threshold + (sum(demand) * policy[1] * policy[2] + 100 * d - 1) // (100 * d))::BIGINT AS target_level
    FROM daily GROUP BY product_id, day_type, policy, d
), stock AS (
    SELECT product_id, sum(on_hand_qty) AS units FROM stock_batches
    WHERE on_hand_qty > 0 AND (expiry_date < '2024-07-01') IS NOT TRUE GROUP BY product_id
)
SELECT levels.*, coalesce(units, 0)::BIGINT AS current_stock,
       CASE WHEN current_stock <= threshold THEN target_level - current_stock ELSE 0 END AS refill_qty
FROM levels LEFT JOIN stock USING (product_id)
