WITH roles AS (
    SELECT department, role, min(hourly_rate) FILTER (WHERE isfinite(hourly_rate)) AS hourly_rate,
           CASE WHEN department = 'Checkout' THEN 8 WHEN department IN ('Stockroom', 'Upkeep') THEN 4
                WHEN department IN ('Service Desk', 'Safety') THEN 3 ELSE 2 END AS base
    FROM employees WHERE department IS NOT NULL AND role IS NOT NULL GROUP BY department, role
), posts AS (
    SELECT store_id, department, role, hourly_rate,
           row_number() OVER (PARTITION BY store_id ORDER BY department, role)::INT AS post_no
    FROM stores, roles, range(8) seats(seat)
    WHERE seat < greatest(1, base - CASE store_size WHEN 'Medium' THEN 1 WHEN 'Small' THEN 2 ELSE 0 END)
)
SELECT 'EM_' || store_id || '_' || post_no AS emp_id, store_id, post_no, department, role, hourly_rate FROM posts
