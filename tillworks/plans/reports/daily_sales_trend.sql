WITH days AS (
    SELECT order_date, (row_number() OVER (ORDER BY order_date) - 1)::INT AS day_index, count(*) AS lines,
           coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT order_datetime::DATE AS order_date, final_price FROM order_lines) GROUP BY order_date
), fits AS (
    SELECT regr_slope(lines, day_index) AS lines_slope, regr_intercept(lines, day_index) AS lines_start,
           regr_slope(revenue, day_index) AS revenue_slope, regr_intercept(revenue, day_index) AS revenue_start
    FROM days HAVING count(*) > 1
)
SELECT days.*, lines_slope, lines_start + lines_slope * day_index AS lines_trend,
       revenue_slope, revenue_start + revenue_slope * day_index AS revenue_trend
FROM days LEFT JOIN fits ON true
