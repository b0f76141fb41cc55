WITH terms AS (
    SELECT order_id, quantity, round(cost_price * (1 + markup), 2)::DECIMAL(28, 2) AS selling_price,
           coalesce(CASE day_type WHEN 'holiday' THEN holiday_discount WHEN 'discount' THEN normal_day_discount END, 0)
               + if(membership = 1, if(recurring = 'Recurring', 0.10, 0.05), 0) AS earned,
           if(EXISTS (FROM master_catalogue m
                      WHERE m.category = p.category AND m.subcategory = p.subcategory
                        AND NOT normal_day_eligible AND NOT holiday_eligible), 0, 0.40) AS at_most
    FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL)
    LEFT JOIN products p USING (product_id) LEFT JOIN shoppers USING (customer_id)
    LEFT JOIN {{event_days}} ON calendar_day = order_datetime::DATE
)
SELECT order_id, count(selling_price) AS billed_lines, count(*) - count(selling_price) AS unpriced_lines,
       count(selling_price) FILTER (WHERE at_most = 0) AS fixed_price_lines,
       count(selling_price) FILTER (WHERE at_most > 0 AND earned > at_most) AS capped_lines,
       coalesce(sum(quantity * selling_price), 0)::DECIMAL(28, 2) AS gross,
       coalesce(sum(quantity * round(selling_price * (1 - least(earned, at_most)), 2)), 0)::DECIMAL(28, 2) AS amount_due
FROM terms GROUP BY order_id
