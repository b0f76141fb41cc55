-- Every day with an event: its type, and the holiday that counts on it.
SELECT calendar_day, kind AS day_type, event_no,
       CASE WHEN kind = 'holiday' THEN name END AS holiday_name,
       CASE WHEN kind = 'holiday' THEN basket_impact END AS basket_impact,
       CASE WHEN kind = 'holiday' THEN traffic_factor END AS traffic_factor,
       CASE WHEN kind = 'holiday' THEN boosted_categories END AS boosted_categories
FROM (
    SELECT *, event_date + unnest(range(-days_before, 4))::INT AS calendar_day
    FROM calendar_events WHERE kind = 'holiday'
    UNION ALL
    SELECT *, event_date FROM calendar_events WHERE kind = 'discount'
)
QUALIFY row_number() OVER (PARTITION BY calendar_day ORDER BY kind = 'holiday' DESC, event_no DESC) = 1
