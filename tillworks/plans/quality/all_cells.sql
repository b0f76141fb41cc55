-- Every value of the nine profiled tables, as text, with its column's place and type.
WITH cells AS (
    SELECT 'order_lines' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shoppers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shoppers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stores)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'vendor_offers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vendor_offers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stock_batches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_batches)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'restock_schedule', * FROM (SELECT COLUMNS(*)::VARCHAR FROM restock_schedule)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'cart_visits', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cart_visits)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position AS column_no, data_type, value
FROM cells JOIN information_schema.columns USING (table_name, column_name)
