-- Every data line of the order files, typed, with the reason if it is invalid.
WITH texts AS (
    SELECT file_name, line_no, line_text, complete,
           fields[list_position(names, 'line_order_id')] AS line_order_id,
           fields[list_position(names, 'order_id')] AS order_id,
           fields[list_position(names, 'customer_id')] AS customer_id,
           fields[list_position(names, 'product_id')] AS product_id,
           fields[list_position(names, 'store_id')] AS store_id,
           fields[list_position(names, 'cashier_id')] AS cashier_id,
           fields[list_position(names, 'order_datetime')] AS sold,
           fields[list_position(names, 'quantity')] AS units,
           fields[list_position(names, 'final_price')] AS price,
           fields[list_position(names, 'return_time')] AS came_back,
           fields[list_position(names, 'money_return')] AS refund
    FROM {{landed_records}} WHERE starts_with(file_name, 'orders/')
), typed AS (
    SELECT *,
           CASE WHEN try_strptime(sold, '%Y-%m-%d %H:%M:%S')::VARCHAR = sold
                THEN try_cast(sold AS TIMESTAMP) END AS order_datetime,
           CASE WHEN regexp_full_match(units, '-?[0-9]+') THEN try_cast(units AS INT) END AS quantity,
           CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(price AS DECIMAL(10, 2)) END AS final_price,
           CASE WHEN try_strptime(came_back, '%Y-%m-%d %H:%M:%S')::VARCHAR = came_back
                THEN try_cast(came_back AS TIMESTAMP) END AS return_time,
           CASE refund WHEN 'True' THEN true WHEN 'False' THEN false END AS money_return
    FROM texts
)
SELECT * EXCLUDE (complete, sold, units, price, came_back, refund),
       CASE WHEN NOT complete THEN 'field_count'
            WHEN line_order_id IS NULL OR sold IS NULL OR units IS NULL THEN 'missing_value'
            WHEN order_datetime IS NULL OR quantity IS NULL OR (price IS NULL) <> (final_price IS NULL)
                 OR (came_back IS NULL) <> (return_time IS NULL) OR (refund IS NULL) <> (money_return IS NULL)
                THEN 'bad_value'
            WHEN greatest(length(line_order_id), length(order_id), length(customer_id), length(product_id),
                          length(store_id), length(cashier_id)) > 25 THEN 'too_long'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
       END AS reason
FROM typed
