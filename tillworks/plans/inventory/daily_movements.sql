-- Every product's movements on every trading day, for the table "bookings" of the enclosing query.
-- Units are numbered as they arrive; "gone" counts those sold or discarded so far.
WITH RECURSIVE trading AS (
    SELECT trading_day, row_number() OVER (ORDER BY trading_day) AS day_no,
           max(if(trading_day IN (SELECT restock_date FROM bookings), trading_day, NULL)) OVER (ORDER BY trading_day)
               AS last_cleanup
    FROM (SELECT DISTINCT order_datetime::DATE AS trading_day FROM order_lines)
), batches AS (
    SELECT product_id, restock_date, restock_date + shelf_life AS expiry_date, prod_lookup_qty AS units
    FROM bookings JOIN products USING (product_id) JOIN trading ON trading_day = restock_date
    WHERE prod_lookup_qty > 0
), wanted AS (
    SELECT product_id, order_datetime::DATE AS trading_day, sum(quantity) AS demand
    FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity > 0 GROUP BY 1, 2
), supply AS MATERIALIZED (
    SELECT p.product_id, t.trading_day, day_no, coalesce(demand, 0) AS demand, coalesce(sum(units), 0) AS delivered,
           coalesce(sum(units) FILTER (WHERE restock_date = t.trading_day), 0) AS received,
           coalesce(sum(units) FILTER (WHERE expiry_date < last_cleanup), 0) AS stale
    FROM products p JOIN trading t ON true
    LEFT JOIN wanted w ON w.product_id = p.product_id AND w.trading_day = t.trading_day
    LEFT JOIN batches b ON b.product_id = p.product_id AND restock_date <= t.trading_day
    GROUP BY 1, 2, 3, 4
), walk AS (
    SELECT product_id, 0::BIGINT AS day_no, 0::HUGEINT AS gone_before, 0::HUGEINT AS gone FROM products
    UNION ALL
    SELECT s.product_id, s.day_no, gone, least(delivered, greatest(gone, stale) + demand)
    FROM walk w JOIN supply s ON s.product_id = w.product_id AND s.day_no = w.day_no + 1
)
SELECT product_id, trading_day, delivered, gone, received, greatest(stale - gone_before, 0) AS expired,
       gone - greatest(gone_before, stale) AS sold, demand - (gone - greatest(gone_before, stale)) AS lost
FROM walk JOIN supply USING (product_id, day_no)
