SELECT product_id, category, count(*) AS lines,
       count(*) FILTER (WHERE final_price < cost_price) AS lines_below_cost,
       count(*) FILTER (WHERE final_price < round(cost_price * (1 + markup), 2)) AS lines_below_list,
       sum(quantity)::BIGINT AS units, sum(quantity * final_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS revenue,
       sum(quantity * cost_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS cost, (revenue - cost)::DECIMAL(28, 2) AS margin
FROM {{catalog_lines}} JOIN products USING (product_id)
WHERE final_price IS NOT NULL
GROUP BY product_id, category
