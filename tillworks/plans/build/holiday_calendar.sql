SELECT calendar_day, holiday_name, event_no,
       calendar_day IN (SELECT event_date - days_before + 1 FROM calendar_events
           WHERE kind = 'holiday') AS restock_start
FROM {{event_days}}
WHERE day_type = 'holiday'
