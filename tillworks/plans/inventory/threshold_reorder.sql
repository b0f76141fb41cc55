-- "supply_to" counts the opening stock and all refills up to and including a line.
WITH terms AS (
    SELECT product_id, shelf_life, coalesce(stock_qty, 0) AS opening, greatest(opening, 24) AS refill,
           (refill + 4) // 5 AS threshold
    FROM products LEFT JOIN (
        SELECT product_id, sum(on_hand_qty)::BIGINT AS stock_qty FROM stock_batches WHERE on_hand_qty > 0 GROUP BY 1
    ) USING (product_id)
), supply AS (
    SELECT *, opening + greatest(demand_to + threshold + refill - 1 - opening, 0) // refill * refill AS supply_to
    FROM {{running_demand}} JOIN terms USING (product_id)
), requests AS (
    SELECT *, supply_to - lag(supply_to, 1, opening) OVER (PARTITION BY product_id ORDER BY demand_to) AS units
    FROM supply QUALIFY units > 0
), cheapest AS (
    SELECT * FROM vendor_offers WHERE vendor_id IS NOT NULL AND per_item_cost >= 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY per_item_cost, vendor_unique_id) = 1
)
SELECT line_order_id, product_id, order_datetime AS requested_at, threshold,
       supply_to - units - demand_to AS stock_left, units AS order_qty, supply_to - demand_to AS stock_after,
       order_datetime::DATE + shelf_life AS expiry_date, vendor_id, vendor_unique_id,
       (units * per_item_cost::DECIMAL(28, 2) + coalesce(delivery_fee, 0))::DECIMAL(28, 2) AS total_cost
FROM requests LEFT JOIN cheapest USING (product_id)
