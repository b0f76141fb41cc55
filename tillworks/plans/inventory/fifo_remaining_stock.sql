SELECT product_id, lot_no, l.expiry_date, opening_qty, coalesce(sum(allocated_qty), 0)::BIGINT AS deducted_qty,
       (opening_qty - coalesce(sum(allocated_qty), 0))::BIGINT AS remaining_qty
FROM {{stock_lots}} l LEFT JOIN {{fifo_allocation}} USING (product_id, lot_no)
GROUP BY 1, 2, 3, 4
