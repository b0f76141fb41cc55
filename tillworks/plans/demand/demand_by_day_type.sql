WITH lines AS (
    SELECT DISTINCT line_order_id, product_id, quantity, order_datetime::DATE AS sold_on,
           coalesce(day_type, 'normal') AS day_type
    FROM order_lines LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
), daily AS (
    SELECT product_id, day_type, sum(quantity) AS sold FROM lines
    WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY product_id, day_type, sold_on
)
SELECT product_id, day_type, sum(sold)::BIGINT AS units, count(*) AS selling_days, max(sold)::BIGINT AS peak_units,
       sum(sold) / trading_days AS mean_daily_units
FROM daily JOIN (SELECT day_type, count(DISTINCT sold_on) AS trading_days FROM lines GROUP BY day_type) USING (day_type)
GROUP BY product_id, day_type, trading_days
