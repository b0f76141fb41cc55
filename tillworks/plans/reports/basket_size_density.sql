WITH baskets AS {{baskets_by_day_kind}}, observed AS (
    SELECT day_kind AS series, size::DOUBLE AS v FROM baskets
    UNION ALL SELECT 'All', sum(size)::DOUBLE FROM baskets GROUP BY order_id
), kernels AS (
    SELECT series, 1.5 * stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS low, max(v) AS high
    FROM observed GROUP BY series HAVING min(v) < max(v)
), grid AS (
    SELECT series, h, range::INT AS point_no, low - 3 * h + (high - low + 6 * h) * range / 199 AS x FROM kernels,
           range(200)
), curves AS (
    SELECT series, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN observed USING (series) GROUP BY series, point_no, x
)
SELECT series, point_no, x, if(height < 1e-12, 0, height) AS density FROM curves
