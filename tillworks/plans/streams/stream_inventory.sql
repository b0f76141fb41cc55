WITH bookings AS (FROM restock_schedule)
SELECT product_id, coalesce(sum(m.received), 0)::BIGINT AS received, coalesce(sum(m.sold), 0)::BIGINT AS sold,
       coalesce(sum(m.lost), 0)::BIGINT AS lost, coalesce(sum(m.expired), 0)::BIGINT AS expired,
       coalesce(max(delivered) - max(gone), 0)::BIGINT AS on_hand
FROM products LEFT JOIN {{daily_movements}} m USING (product_id) GROUP BY product_id
