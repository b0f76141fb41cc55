WITH bookings AS (FROM restock_schedule)
SELECT product_id, trading_day AS restock_date, trading_day + shelf_life AS expiry_date,
       least(received, delivered - max(gone) OVER (PARTITION BY product_id))::BIGINT AS on_hand_qty
FROM {{daily_movements}} JOIN products USING (product_id)
QUALIFY on_hand_qty > 0
