SELECT *, greatest(0, trunc(round(raw_count, 6)))::INT AS expected_customers
FROM (
    SELECT store_id, calendar_day,
           50::DOUBLE * CASE category WHEN 'High' THEN 1.20 WHEN 'Medium' THEN 0.85 WHEN 'Low' THEN 0.65 ELSE 1 END
           * CASE parking_space WHEN 'Very Limited' THEN 0.95 WHEN 'Limited' THEN 0.97
                                WHEN 'Adequate' THEN 1.03 WHEN 'Spacious' THEN 1.07 ELSE 1 END
           * [0.70, 0.68, 0.72, 0.75, 0.70, 0.80, 0.82, 0.88, 0.93, 1, 1.05, 1.10][month(calendar_day)]
           * [1, 0.85, 0.90, 1.05, 1.10, 1.20, 1.15][isodow(calendar_day)]
           * if(day_type = 'holiday', coalesce(traffic_factor, 0.80), 1)
           * if(day_type = 'normal', 0.85, 1.20) AS raw_count
    FROM stores, {{year_days}}
)
