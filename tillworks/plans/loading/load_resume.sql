WITH mark AS (
    SELECT coalesce(max(try_cast(regexp_extract(line_order_id, '_([0-9]{1,18})$', 1) AS BIGINT)), 0) AS resume_mark
    FROM order_lines
), landed AS (
    SELECT *, try_cast(regexp_extract(line_order_id, '_([0-9]{1,18})$', 1) AS BIGINT) AS line_number
    FROM {{load_order_files}}
)
SELECT line_order_id, line_number, row_number() OVER (ORDER BY line_number, line_order_id) AS load_position,
       resume_mark, order_datetime, quantity, final_price
FROM landed JOIN mark ON line_number > resume_mark
