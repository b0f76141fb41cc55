WITH amounts AS (
    SELECT customer_id, unnest(['quantity', 'revenue', 'lines']) AS measure,
           unnest([sum(quantity)::DECIMAL(28, 2), coalesce(sum(final_price), 0)::DECIMAL(28, 2),
                   count(order_id)::DECIMAL(28, 2)]) AS amount
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY amount DESC, customer_id)::INT AS place, customer_id,
       amount
FROM amounts QUALIFY place <= 10
