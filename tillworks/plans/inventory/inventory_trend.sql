WITH bookings AS (FROM restock_schedule)
SELECT category, month_start, sum(m.received)::BIGINT AS received, sum(m.sold)::BIGINT AS sold,
       sum(m.lost)::BIGINT AS lost, sum(m.expired)::BIGINT AS expired,
       (sum(sum(m.received - m.sold - m.expired)) OVER (PARTITION BY category ORDER BY month_start))::BIGINT
           AS closing_stock
FROM (SELECT *, date_trunc('month', trading_day)::DATE AS month_start FROM {{daily_movements}}) m
JOIN products USING (product_id)
WHERE category IS NOT NULL GROUP BY category, month_start
