-- Order lines with the restock period of their product.
SELECT line_order_id, product_id, order_datetime, quantity,
       CASE WHEN shelf_life < 6 THEN 3 WHEN shelf_life <= 12 THEN 6 WHEN shelf_life <= 30 THEN 15
            WHEN shelf_life <= 90 THEN 30 ELSE 90 END AS period_days
FROM order_lines JOIN products USING (product_id)
WHERE shelf_life IS NOT NULL
