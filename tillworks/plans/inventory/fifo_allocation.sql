SELECT line_order_id, lot_no, product_id, expiry_date,
       least(demand_to, stock_to) - greatest(demand_to - quantity, stock_to - opening_qty) AS allocated_qty
FROM {{running_demand}} JOIN {{stock_lots}} USING (product_id)
WHERE demand_to - quantity < stock_to AND stock_to - opening_qty < demand_to
