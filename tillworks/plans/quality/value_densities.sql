WITH observed AS (
    SELECT 'cart_size' AS series, cart_size::DOUBLE AS v FROM cart_visits
    UNION ALL SELECT 'income', income FROM cart_visits
    UNION ALL SELECT 'cart_size_discount', cart_size FROM cart_visits WHERE holiday = 'Normal Day' AND discount_flag = 1
    UNION ALL SELECT 'cart_size_no_discount', cart_size FROM cart_visits WHERE holiday = 'Normal Day'
              AND discount_flag = 0
    UNION ALL SELECT 'normal_day_discount', normal_day_discount FROM products
    UNION ALL SELECT 'holiday_discount', holiday_discount FROM products
), kernels AS (
    SELECT series, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS low, max(v) AS high
    FROM observed GROUP BY series HAVING min(v) < max(v)
), grid AS (
    SELECT series, h, range::INT AS point_no, low - 3 * h + (high - low + 6 * h) * range / 199 AS x FROM kernels,
           range(200)
), curves AS (
    SELECT series, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN observed USING (series) GROUP BY series, point_no, x
)
SELECT series, point_no, x, if(height < 1e-12, 0, height) AS density FROM curves
