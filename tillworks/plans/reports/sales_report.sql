WITH labelled AS (
    SELECT quantity, final_price, unnest(['month', 'weekday', 'season', 'store']) AS section,
           unnest([monthname(order_datetime), nullif(dayname(order_datetime), 'Sunday'),
                   ['Winter', 'Spring', 'Summer', 'Fall', 'Winter'][month(order_datetime) // 3 + 1], store_id]) AS label
    FROM order_lines
), figures AS (
    SELECT section, label, count(*) AS lines, count(final_price) AS priced_lines, sum(quantity)::BIGINT AS quantity,
           coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(quantity * final_price), 0)::DECIMAL(28, 2) AS line_total
    FROM labelled GROUP BY section, label
), periods AS (
    SELECT DISTINCT unnest(['month', 'weekday', 'season']) AS section,
           unnest([monthname(calendar_day), nullif(dayname(calendar_day), 'Sunday'), season]) AS label
    FROM {{year_days}}
)
SELECT * FROM figures FULL JOIN periods USING (section, label) WHERE label IS NOT NULL
