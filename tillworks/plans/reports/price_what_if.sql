WITH totals AS (
    SELECT rate, promotions, coalesce(sum(quantity * cost_price), 0) AS cost,
           coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0) AS present,
           coalesce(sum(quantity * round(cost_price::DECIMAL(28, 2) * (1 + markup * (1 - if(promotions, discount, 0)))
                                         * if(is_member, 1 - rate, 1), 2)), 0) AS sales
    FROM (VALUES (0.05), (0.10), (0.15), (0.20)) rates(rate)
    JOIN (VALUES (true), (false)) switches(promotions) ON true
    LEFT JOIN {{priced_lines}} ON unit_price IS NOT NULL
    GROUP BY rate, promotions
)
SELECT rate::DECIMAL(3, 2) AS member_discount, promotions, sales::DECIMAL(28, 2) AS total_sales,
       (sales - cost)::DECIMAL(28, 2) AS margin, (sales - present)::DECIMAL(28, 2) AS sales_change
FROM totals
