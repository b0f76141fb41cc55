WITH timed AS (
    SELECT *, epoch_us(order_datetime) AS moment,
           min(epoch_us(order_datetime)) OVER (PARTITION BY period_days) AS anchor
    FROM {{lines_with_period}}
)
SELECT product_id, make_timestamp(moment - (moment - anchor) % (period_days * 86400000000))::DATE AS restock_date,
       period_days, sum(quantity)::BIGINT AS total_sold,
       ceil(sum(quantity)::DOUBLE
            * CASE period_days WHEN 6 THEN 1.08 WHEN 30 THEN 1.12 WHEN 90 THEN 1.15 ELSE 1.10 END::DOUBLE)::BIGINT
           AS prod_lookup_qty
FROM timed GROUP BY 1, 2, 3
