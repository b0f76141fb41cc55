SELECT order_datetime::DATE AS order_date, count(*) AS lines, count(*) FILTER (WHERE inserted) AS inserted_lines,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue
FROM {{merged_lines}} GROUP BY 1
