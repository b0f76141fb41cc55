WITH labelled AS (
    SELECT cart_size,
           unnest(['all', 'holiday', 'day_kind', 'discount', 'month', 'normal_day_discount',
               'normal_day_month']) AS section,
           unnest(['all', holiday, CASE WHEN holiday = 'Normal Day' THEN holiday WHEN holiday IS NOT NULL
               THEN 'Holiday' END,
                   discount_flag::VARCHAR, month(visit_date)::VARCHAR,
                   if(holiday = 'Normal Day', discount_flag::VARCHAR, NULL),
                   if(holiday = 'Normal Day', month(visit_date)::VARCHAR, NULL)]) AS label
    FROM cart_visits WHERE cart_size IS NOT NULL
)
SELECT section, label, count(*) AS visits, avg(cart_size) AS mean_size, median(cart_size) AS median_size,
       stddev_samp(cart_size) AS std_size
FROM labelled WHERE label IS NOT NULL GROUP BY section, label
