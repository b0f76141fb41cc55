SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(value) AS distinct_count,
       (sum(n) - count(value))::BIGINT AS duplicate_gap, first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM (SELECT table_name, column_name, value, count(value) AS n FROM {{all_cells}}
      WHERE data_type = 'VARCHAR' GROUP BY 1, 2, 3)
GROUP BY table_name, column_name
