SELECT order_id, o.store_id, cashier_id,
       CASE WHEN cashier_id IS NULL THEN 'no_cashier' WHEN emp_id IS NULL THEN 'unknown_cashier'
            WHEN (e.store_id = o.store_id) IS NOT TRUE THEN 'other_store'
            WHEN department = 'Checkout' THEN 'till_staff' ELSE 'other_department' END AS status
FROM {{opening_lines}} o LEFT JOIN employees e ON emp_id = cashier_id
