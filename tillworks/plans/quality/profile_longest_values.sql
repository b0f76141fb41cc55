SELECT table_name, column_name, max(length(value))::INT AS max_length,
       first(value ORDER BY length(value) DESC NULLS LAST, value) AS longest_value
FROM {{all_cells}} WHERE data_type = 'VARCHAR' GROUP BY table_name, column_name
