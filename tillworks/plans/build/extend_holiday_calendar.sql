WITH holidays AS (
    SELECT event_no, name, event_date, days_before FROM calendar_events WHERE kind = 'holiday'
), copies AS (
    SELECT event_no AS pattern, name, y, try_cast(y || strftime(event_date, '-%m-%d') AS DATE) AS event_date, days_before
    FROM (SELECT * FROM holidays QUALIFY event_no = max(event_no) OVER (PARTITION BY name)), range(2026, 2031) years(y)
), events AS (
    SELECT *, false AS is_new FROM holidays
    UNION ALL
    SELECT (SELECT max(event_no) FROM calendar_events) + row_number() OVER (ORDER BY y, pattern),
           name, event_date, days_before, true
    FROM copies c
    WHERE event_date IS NOT NULL AND NOT EXISTS (FROM holidays h WHERE h.name = c.name AND year(h.event_date) = y)
)
SELECT calendar_day, name AS holiday_name, event_no,
       calendar_day IN (SELECT event_date - days_before + 1 FROM events) AS restock_start, is_new
FROM (SELECT *, event_date + unnest(range(-days_before, 4))::INT AS calendar_day FROM events)
QUALIFY event_no = max(event_no) OVER (PARTITION BY calendar_day)
