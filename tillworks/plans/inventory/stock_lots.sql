-- The pooled lots in order of use, with their running total.
SELECT product_id, expiry_date, sum(on_hand_qty)::BIGINT AS opening_qty,
       (row_number() OVER by_expiry)::INT AS lot_no, (sum(sum(on_hand_qty)) OVER by_expiry)::BIGINT AS stock_to
FROM stock_batches WHERE on_hand_qty > 0 AND product_id IS NOT NULL
GROUP BY product_id, expiry_date
WINDOW by_expiry AS (PARTITION BY product_id ORDER BY expiry_date NULLS LAST)
