-- The year's lines with their price inputs and their price.
SELECT *, round(cost_price::DECIMAL(28, 2) * (1 + markup * (1 - discount))
                * CASE WHEN is_member THEN 0.85 ELSE 1 END, 2)::DECIMAL(18, 2) AS unit_price
FROM (
    SELECT l.*, l.order_datetime::DATE AS order_date, p.cost_price, p.markup,
           coalesce(d.day_type, 'normal') AS day_type, coalesce(s.membership = 1, false) AS is_member,
           coalesce(CASE d.day_type WHEN 'holiday' THEN p.holiday_discount
                                    WHEN 'discount' THEN p.normal_day_discount END, 0)::DECIMAL(5, 2) AS discount
    FROM (SELECT DISTINCT * FROM order_lines) l
    JOIN products p ON p.product_id = l.product_id
    LEFT JOIN shoppers s ON s.customer_id = l.customer_id
    LEFT JOIN {{event_days}} d ON d.calendar_day = l.order_datetime::DATE
    WHERE year(l.order_datetime) = 2024 AND l.quantity <= 70
)
