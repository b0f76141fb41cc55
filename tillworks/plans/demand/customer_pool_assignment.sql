WITH entries AS (
    SELECT customer_id, unnest(range(1, 1 + CASE recurring WHEN 'Recurring' THEN 12 WHEN 'Non-Recurring' THEN 3
                                                           WHEN 'One Time Customer' THEN 1 ELSE 0 END))::INT AS copy_no
    FROM shoppers
), pool AS (
    SELECT *, row_number() OVER (ORDER BY copy_no, customer_id) - 1 AS place FROM entries
), baskets AS (
    SELECT order_id, row_number() OVER (ORDER BY min(order_datetime), order_id) - 1 AS order_no,
           (SELECT nullif(count(*), 0) FROM pool) AS pool_size
    FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, order_no, customer_id, copy_no FROM baskets LEFT JOIN pool ON place = order_no % pool_size
