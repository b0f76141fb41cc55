WITH observed AS (
    SELECT if(holiday = 'Normal Day', holiday, 'Holiday') AS day_kind, cart_size::DOUBLE AS v
    FROM cart_visits WHERE holiday IS NOT NULL
), kernels AS (
    SELECT day_kind, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS low, max(v) AS high
    FROM observed GROUP BY day_kind HAVING min(v) < max(v)
), grid AS (
    SELECT day_kind, h, range::INT AS point_no, low - 3 * h + (high - low + 6 * h) * range / 199 AS x
    FROM kernels, range(200)
), curves AS (
    SELECT day_kind, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN observed USING (day_kind) GROUP BY day_kind, point_no, x
)
SELECT day_kind, point_no, x, if(height < 1e-12, 0, height) AS density FROM curves
