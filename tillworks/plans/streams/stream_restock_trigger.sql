SELECT restock_date, count(product_id) AS batches, count(DISTINCT product_id) AS products,
       coalesce(sum(prod_lookup_qty), 0)::BIGINT AS units, min(restock_date + shelf_life) AS first_expiry
FROM (SELECT restock_date FROM restock_schedule INTERSECT SELECT order_datetime::DATE FROM order_lines)
LEFT JOIN (SELECT * FROM restock_schedule JOIN products USING (product_id) WHERE prod_lookup_qty > 0)
          USING (restock_date)
GROUP BY restock_date
