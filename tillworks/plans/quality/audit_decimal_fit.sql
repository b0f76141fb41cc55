SELECT *, if(stored_value IS NULL, 'overflow', 'rounded') AS problem
FROM (
    SELECT 'products' AS table_name, product_id AS row_key, 'rating' AS column_name, rating AS raw_value,
           try_cast(rating::VARCHAR AS DECIMAL(3, 1))::DECIMAL(10, 2) AS stored_value
    FROM products
    UNION ALL
    SELECT 'employees', emp_id, 'hourly_rate', hourly_rate, try_cast(hourly_rate::VARCHAR AS DECIMAL(10, 2))
    FROM employees
)
WHERE raw_value IS DISTINCT FROM stored_value::VARCHAR::DOUBLE
