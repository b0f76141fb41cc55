WITH bookings AS (FROM restock_schedule), days AS (
    SELECT product_id, trading_day, lost,
           min(trading_day) FILTER (WHERE received > 0)
               OVER (PARTITION BY product_id ORDER BY trading_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS restocked_on
    FROM {{daily_movements}}
)
SELECT product_id, min(trading_day) AS first_day, max(trading_day) AS last_day, count(*) AS days_with_loss,
       sum(lost)::BIGINT AS lost, restocked_on
FROM days WHERE days.lost > 0 GROUP BY product_id, restocked_on
