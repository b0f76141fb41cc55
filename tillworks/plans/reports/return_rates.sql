WITH lines AS (
    SELECT coalesce(category, 'Unknown') AS category, money_return, quantity * final_price AS amount,
           (epoch_us(nullif(return_time, TIMESTAMP '1900-01-01')) - epoch_us(order_datetime)) / 1e6 AS waited
    FROM (SELECT DISTINCT * FROM order_lines) LEFT JOIN products USING (product_id)
), judged AS (
    SELECT *, waited >= 0 AND waited < 604800 AS in_time FROM lines
)
SELECT category, count(*) AS lines, count(*) FILTER (WHERE in_time) AS accepted,
       count(*) FILTER (WHERE waited >= 604800) AS late, count(*) FILTER (WHERE waited < 0) AS invalid,
       count(*) FILTER (WHERE in_time AND money_return) AS refunded,
       coalesce(sum(amount) FILTER (WHERE in_time AND money_return), 0)::DECIMAL(28, 2) AS refund_amount,
       count(*) FILTER (WHERE in_time) / count(*) AS return_rate
FROM judged GROUP BY category
