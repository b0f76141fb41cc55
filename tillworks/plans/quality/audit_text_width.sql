SELECT table_name, column_name, max_width, count(*) FILTER (WHERE length(value) > max_width) AS too_long,
       min(row_key) FILTER (WHERE length(value) > max_width) AS first_key
FROM {{text_widths}} GROUP BY 1, 2, 3
