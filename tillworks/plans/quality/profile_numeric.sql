SELECT table_name, column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT *, if(isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS v FROM {{all_cells}}
      WHERE data_type IN ('INTEGER', 'DOUBLE') OR data_type LIKE 'DECIMAL%')
GROUP BY table_name, column_name
