SELECT * FROM shoppers WHERE customer_id IN (SELECT customer_id FROM order_lines)
