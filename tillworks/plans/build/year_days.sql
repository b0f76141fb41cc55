-- Every day of 2024 with its season and events.
SELECT calendar_day, coalesce(day_type, 'normal') AS day_type, holiday_name, traffic_factor, boosted_categories,
       CASE WHEN month(calendar_day) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(calendar_day) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(calendar_day) BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season
FROM (SELECT DATE '2024-01-01' + range::INT AS calendar_day FROM range(366))
LEFT JOIN {{event_days}} USING (calendar_day)
