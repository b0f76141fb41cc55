WITH bookings AS {{restock_plan}}, totals AS (
    SELECT period_days, count(DISTINCT product_id) AS products, sum(received)::BIGINT AS received,
           sum(sold)::BIGINT AS sold, sum(lost)::BIGINT AS lost, sum(expired)::BIGINT AS expired
    FROM {{daily_movements}} JOIN (SELECT DISTINCT product_id, period_days FROM bookings) USING (product_id)
    GROUP BY period_days
)
SELECT *, received - sold - expired AS on_hand, sold / nullif(sold + lost, 0) AS fill_rate,
       expired / nullif(received, 0) AS waste_rate
FROM totals
