SELECT line_order_id, order_date, product_id, quantity, day_type, discount, unit_price,
       (quantity * unit_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS line_total
FROM {{priced_lines}}
