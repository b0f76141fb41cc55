WITH months AS (
    SELECT store_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS lines,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           sum(quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS rule_sales,
           sum(quantity * cost_price)::DECIMAL(28, 2) AS cost,
           coalesce(sum(quantity * (final_price - unit_price::DECIMAL(27, 2))), 0)::DECIMAL(28, 2) AS till_gap
    FROM {{priced_lines}} WHERE unit_price IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, month_start, region, lines, orders, units AS quantity, rule_sales, cost,
       (rule_sales - cost)::DECIMAL(28, 2) AS margin, (rule_sales - cost) / nullif(rule_sales, 0) AS margin_rate,
       till_gap
FROM months LEFT JOIN stores USING (store_id)
