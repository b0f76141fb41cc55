WITH scored AS (
    SELECT order_id,
           15::DOUBLE * [0.95, 0.90, 0.95, 1, 1.05, 1.15, 1.20][isodow(order_datetime)]
               * CASE category WHEN 'High' THEN 1.15 WHEN 'Low' THEN 0.85 ELSE 1 END * if(membership = 1, 1.15, 0.90)
           + 22.5 * (coalesce(basket_impact, 1) - 1) + if(day_type IS NULL, 0, 3.75) AS raw_score
    FROM {{opening_lines}} LEFT JOIN stores USING (store_id) LEFT JOIN shoppers USING (customer_id)
    LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
), sized AS (
    SELECT *, greatest(1, trunc(round(raw_score, 6)))::INT AS basket_size FROM scored
)
SELECT *, 1 + 19 / (1 + exp(-0.1 * (basket_size - 30))) AS expected_lines FROM sized
