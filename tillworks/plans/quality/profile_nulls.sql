SELECT *, required AND null_count > 0 AS violated
FROM (
    SELECT table_name, column_name, column_no::INT AS column_no, count(*) AS row_count,
           count(*) - count(value) AS null_count,
           table_name = 'restock_schedule' OR column_name IN ('order_datetime', 'quantity', 'on_hand_qty')
               OR column_no = 1 AND table_name NOT IN ('stock_batches', 'cart_visits') AS required
    FROM {{all_cells}} c GROUP BY table_name, column_name, c.column_no
)
