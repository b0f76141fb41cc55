SELECT calendar_day, coalesce(holiday_name, 'Normal Day') AS holiday_name, (day_type <> 'normal')::INT AS discount_flag,
       season, (isodow(calendar_day) - 1)::INT AS weekday,
       (SELECT count(*) FROM order_lines WHERE order_datetime::DATE = calendar_day) AS lines
FROM {{year_days}}
