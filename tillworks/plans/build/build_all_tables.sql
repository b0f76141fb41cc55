SELECT 'stores' AS table_name, count(*) AS row_count FROM stores
UNION ALL SELECT 'staffing', count(*) FROM {{staffing_plan}}
UNION ALL SELECT 'assortment', count(*) FROM {{product_assortment_build}}
UNION ALL SELECT 'orders', count(*) FROM {{order_line_pricing}}
UNION ALL SELECT 'customers', count(*) FROM {{active_customers}}
UNION ALL SELECT 'holiday_lookup', count(*) FROM {{holiday_calendar}}
UNION ALL SELECT 'holiday_dates', count(*) FROM {{holiday_calendar}}
UNION ALL SELECT 'holiday_restock', count(*) FROM calendar_events WHERE kind = 'holiday'
UNION ALL SELECT 'discount_dates', count(DISTINCT event_date) FROM calendar_events WHERE kind = 'discount'
UNION ALL SELECT 'inventory_lookup', count(*) FROM {{restock_plan}}
UNION ALL SELECT 'restock_dates', count(DISTINCT restock_date) FROM {{restock_plan}}
UNION ALL SELECT 'vendor_prices', count(subcategory) FROM products
UNION ALL SELECT 'markup_discount', count(*) FROM products
