WITH lines AS (
    SELECT d.*, coalesce(s.units, 0) AS stock_qty
    FROM {{running_demand}} d
    LEFT JOIN (SELECT product_id, max(stock_to) AS units FROM {{stock_lots}} GROUP BY 1) s USING (product_id)
)
SELECT product_id, stock_qty, max(demand_to) AS demand_qty, max(demand_to) - stock_qty AS shortage_qty,
       count(*) AS short_lines, arg_min(line_order_id, demand_to) AS first_short_line,
       arg_min(order_datetime, demand_to) AS first_short_time
FROM lines WHERE demand_to > stock_qty GROUP BY product_id, stock_qty
