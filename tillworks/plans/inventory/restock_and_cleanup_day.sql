SELECT * FROM (
    SELECT *, false AS is_new FROM stock_batches
    UNION ALL
    SELECT product_id, prod_lookup_qty, restock_date, restock_date + shelf_life, true
    FROM restock_schedule r JOIN products p USING (product_id)
    WHERE restock_date = DATE '2024-07-01'
      AND NOT EXISTS (FROM stock_batches b WHERE b.product_id = p.product_id
                                             AND b.expiry_date = r.restock_date + p.shelf_life)
)
WHERE on_hand_qty > 0 AND (expiry_date IS NULL OR expiry_date >= DATE '2024-07-01')
