SELECT *, round(selling_price::DECIMAL(28, 2) * (1 - applied_discount), 2)::DECIMAL(28, 2) AS discounted_price
FROM (
    SELECT DISTINCT line_order_id, round(cost_price * (1 + markup), 2)::DECIMAL(18, 2) AS selling_price,
           (coalesce(CASE day_type WHEN 'holiday' THEN holiday_discount WHEN 'discount' THEN normal_day_discount END, 0)
            + 0.20 * coalesce(membership, 0))::DECIMAL(18, 2) AS applied_discount
    FROM order_lines JOIN products USING (product_id) LEFT JOIN shoppers USING (customer_id)
    LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
)
