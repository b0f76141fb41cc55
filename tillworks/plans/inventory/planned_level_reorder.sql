-- "supplied" counts the opening stock and all refills, and "demanded" all units ordered, up to the end of a day.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT line_order_id, product_id, order_datetime, quantity, threshold, current_stock,
           greatest(target_level - threshold, 1) AS refill,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY order_datetime, line_order_id) AS demand_to,
           dense_rank() OVER (PARTITION BY product_id ORDER BY order_datetime::DATE) AS day_no
    FROM (
        SELECT DISTINCT line_order_id, product_id, order_datetime, quantity, coalesce(day_type, 'normal') AS day_type
        FROM order_lines LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE WHERE quantity > 0
    ) JOIN {{stock_level_plan}} USING (product_id, day_type)
), days AS MATERIALIZED (
    SELECT product_id, day_no, threshold, refill, max(demand_to) AS demanded FROM lines GROUP BY ALL
), walk AS (
    SELECT DISTINCT product_id, 0::BIGINT AS day_no, current_stock::HUGEINT AS supplied FROM lines
    UNION ALL
    SELECT d.product_id, d.day_no, supplied + greatest(demanded + threshold + refill - supplied, 0) // refill * refill
    FROM walk w JOIN days d ON d.product_id = w.product_id AND d.day_no = w.day_no + 1
), supply AS (
    SELECT l.*, supplied + greatest(demand_to + threshold + refill - supplied, 0) // refill * refill AS supply_to
    FROM lines l JOIN walk w ON w.product_id = l.product_id AND w.day_no = l.day_no - 1
), requests AS (
    SELECT *, supply_to - lag(supply_to, 1, current_stock) OVER (PARTITION BY product_id ORDER BY demand_to) AS units
    FROM supply QUALIFY units > 0
), cheapest AS (
    SELECT * FROM vendor_offers WHERE vendor_id IS NOT NULL AND per_item_cost >= 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY per_item_cost, vendor_unique_id) = 1
)
SELECT line_order_id, product_id, order_datetime AS requested_at, threshold,
       (supply_to - units - demand_to)::BIGINT AS stock_left, units::BIGINT AS order_qty,
       (supply_to - demand_to)::BIGINT AS stock_after, order_datetime::DATE + shelf_life AS expiry_date,
       vendor_id, vendor_unique_id,
       (units::BIGINT * per_item_cost::DECIMAL(28, 2) + coalesce(delivery_fee, 0))::DECIMAL(28, 2) AS total_cost
FROM requests JOIN products USING (product_id) LEFT JOIN cheapest USING (product_id)
