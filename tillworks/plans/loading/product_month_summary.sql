SELECT product_id, date_trunc('month', order_datetime)::DATE AS month_start, count(*) AS lines,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(quantity * final_price), 0)::DECIMAL(28, 2) AS line_total,
       max(order_datetime) AS last_order
FROM {{merged_lines}} WHERE product_id IS NOT NULL GROUP BY 1, 2
