-- Each order's lines on holidays and on other days, summed.
SELECT if(day_type = 'holiday', 'Holiday', 'Normal Day') AS day_kind, order_id, count(*) AS lines,
       sum(quantity)::BIGINT AS size, sum(final_price) AS worth
FROM order_lines LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
WHERE order_id IS NOT NULL GROUP BY 1, 2
