WITH texts AS (
    SELECT file_name, line_no, fields[list_position(names, 'product_id')] AS product_id,
           [fields[list_position(names, name)]
               FOR name IN ['markup', 'normal_day_discount', 'holiday_discount']] AS rates
    FROM {{landed_records}} WHERE starts_with(file_name, 'markup/') AND complete
), latest AS (
    SELECT product_id, file_name, [try_cast(rate AS DECIMAL(5, 2)) FOR rate IN rates] AS parsed
    FROM texts
    WHERE list_bool_and([rate IS NULL OR regexp_full_match(rate, '-?[0-9]+(\.[0-9]+)?')
                                     AND try_cast(rate AS DECIMAL(5, 2)) IS NOT NULL FOR rate IN rates])
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT product_id, if(file_name IS NULL, markup, parsed[1]) AS markup,
       if(file_name IS NULL, normal_day_discount, parsed[2]) AS normal_day_discount,
       if(file_name IS NULL, holiday_discount, parsed[3]) AS holiday_discount, file_name AS source_file
FROM products LEFT JOIN latest USING (product_id)
