WITH observed AS (
    SELECT 'order_lines.quantity' AS series, 15 AS bins, quantity * 100::BIGINT AS cents FROM order_lines
    UNION ALL SELECT 'order_lines.final_price', 15, (final_price * 100)::BIGINT FROM order_lines
    UNION ALL SELECT 'shoppers.age', 15, age * 100::BIGINT FROM shoppers
    UNION ALL SELECT 'employees.age', 15, age * 100::BIGINT FROM employees
    UNION ALL SELECT 'products.markup', 30, (markup * 100)::BIGINT FROM products
), ranges AS (
    SELECT series, bins, avg(cents) / 100 AS series_mean,
           min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
           max(cents) + if(min(cents) = max(cents), 50, 0) AS high
    FROM observed WHERE cents IS NOT NULL GROUP BY series, bins
), edges AS (
    SELECT *, unnest(range(1, bins + 1))::INT AS bin_no FROM ranges
)
SELECT series, bin_no, (low + (high - low) * (bin_no - 1) / bins) / 100 AS bin_low,
       (low + (high - low) * bin_no / bins) / 100 AS bin_high,
       (SELECT count(*) FROM observed o
        WHERE o.series = e.series AND (cents - low) * e.bins >= (high - low) * (bin_no - 1)
          AND ((cents - low) * e.bins < (high - low) * bin_no OR bin_no = e.bins)) AS frequency,
       series_mean
FROM edges e
