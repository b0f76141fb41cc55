SELECT product_id, time_bucket(to_days(period_days), order_datetime, TIMESTAMP '2024-01-01 07:00:00') AS period_start,
       period_days, count(*) AS lines, sum(quantity)::BIGINT AS total_sold
FROM {{lines_with_period}} GROUP BY 1, 2, 3
