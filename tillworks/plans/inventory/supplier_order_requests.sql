WITH cheapest AS (
    SELECT * FROM vendor_offers WHERE vendor_id IS NOT NULL AND per_item_cost >= 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY per_item_cost, vendor_unique_id) = 1
)
SELECT vendor_id, restock_date, count(DISTINCT product_id) AS products, sum(prod_lookup_qty)::BIGINT AS units,
       sum(prod_lookup_qty * per_item_cost)::DECIMAL(28, 2) AS goods_cost,
       coalesce(max(c.delivery_fee), 0)::DECIMAL(10, 2) AS delivery_fee,
       (sum(prod_lookup_qty * per_item_cost) + coalesce(max(c.delivery_fee), 0))::DECIMAL(28, 2) AS total_cost
FROM restock_schedule JOIN cheapest c USING (product_id)
WHERE restock_date IS NOT NULL AND prod_lookup_qty > 0
GROUP BY vendor_id, restock_date
