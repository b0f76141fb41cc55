SELECT product_id, ending::DECIMAL(3, 2) AS ending, marked_up,
       (floor(marked_up) + ending + (marked_up > floor(marked_up) + ending)::INT)::DECIMAL(18, 2) AS shelf_price
FROM (SELECT product_id, (cost_price * 1.25)::DECIMAL(18, 4) AS marked_up FROM products WHERE cost_price IS NOT NULL),
     (VALUES (0.29), (0.49), (0.99)) endings(ending)
