SELECT order_datetime::DATE AS order_date, count(*) AS row_count, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue, count(*) - count(final_price) AS null_prices,
       count(*) FILTER (WHERE return_time = TIMESTAMP '1900-01-01') AS never_returned,
       count(*) FILTER (WHERE money_return) AS refunds, max(order_datetime) AS last_order
FROM order_lines GROUP BY 1
