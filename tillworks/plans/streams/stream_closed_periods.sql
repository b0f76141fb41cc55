-- A period is closed once a line sold a day after its end has come. Its lines of later deliveries are late.
WITH landed AS (
    SELECT product_id, order_datetime, quantity, period_days,
           time_bucket(to_days(period_days), order_datetime, TIMESTAMP '2024-01-01 07:00:00') AS period_start,
           (coalesce(arrived_at, order_datetime) >= '2024-05-01')::INT
               + (coalesce(arrived_at, order_datetime) >= '2024-09-01')::INT AS delivery
    FROM {{lines_with_period}} LEFT JOIN order_arrivals USING (line_order_id)
), judged AS (
    SELECT *, period_start + to_days(period_days + 1) <= max(order_datetime) OVER () AS closed,
           (period_start + to_days(period_days + 1)
            <= max(order_datetime) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               IS TRUE AS late
    FROM landed
)
SELECT product_id, period_start, period_days, closed,
       count(*) FILTER (WHERE NOT late) AS lines, sum(if(late, 0, quantity))::BIGINT AS total_sold,
       count(*) FILTER (WHERE late) AS late_lines, sum(if(late, quantity, 0))::BIGINT AS late_sold
FROM judged GROUP BY ALL
