WITH needs AS (
    SELECT product_id, date_trunc('week', restock_date)::DATE AS week_start, sum(prod_lookup_qty)::BIGINT AS units
    FROM restock_schedule WHERE product_id IS NOT NULL AND restock_date IS NOT NULL AND prod_lookup_qty > 0
    GROUP BY ALL
), quotes AS (
    SELECT product_id, week_start, units, vendor_unique_id, vendor_id,
           round(per_item_cost * CASE WHEN units >= 50 THEN 0.90 WHEN units >= 10 THEN 1 ELSE 1.10 END, 2)
               ::DECIMAL(18, 2) AS unit_price,
           (units * unit_price::DECIMAL(28, 2) + coalesce(delivery_fee, 0))::DECIMAL(28, 2) AS total_cost
    FROM needs LEFT JOIN (FROM vendor_offers WHERE vendor_id IS NOT NULL AND per_item_cost >= 0) USING (product_id)
)
SELECT * FROM quotes
QUALIFY row_number() OVER (PARTITION BY product_id, week_start ORDER BY total_cost, vendor_unique_id) = 1
