WITH labelled AS (
    SELECT cart_size, unnest(['family_size', 'day_kind']) AS section,
           unnest([family_size::VARCHAR,
                   CASE WHEN holiday = 'Normal Day' THEN holiday WHEN holiday IS NOT NULL THEN 'Holiday' END]) AS label
    FROM cart_visits WHERE cart_size IS NOT NULL
), boxes AS (
    SELECT section, label, quantile_cont(cart_size, 0.25) AS q1, median(cart_size) AS median,
           quantile_cont(cart_size, 0.75) AS q3
    FROM labelled GROUP BY section, label
), fenced AS (
    SELECT *, cart_size BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM labelled JOIN boxes USING (section, label)
)
SELECT section, label, count(*) AS visits, q1, median, q3, min(cart_size) FILTER (WHERE inside) AS whisker_low,
       max(cart_size) FILTER (WHERE inside) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS outliers
FROM fenced GROUP BY section, label, q1, median, q3
