WITH numbered AS (
    SELECT line_order_id, order_id, row_number() OVER (ORDER BY order_datetime, line_order_id) AS line_no
    FROM (SELECT DISTINCT * FROM order_lines)
), grouped AS (
    SELECT *, CASE WHEN order_id IS NOT NULL THEN min(line_no) OVER (PARTITION BY order_id) END AS first_line
    FROM numbered
)
SELECT line_order_id, 'LN_' || line_no AS new_line_id,
       CASE WHEN order_id IS NOT NULL
            THEN 'OR_' || dense_rank() OVER (ORDER BY first_line NULLS LAST) END AS new_order_id
FROM grouped
