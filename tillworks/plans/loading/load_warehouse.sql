SELECT table_name, count(*) AS rows_read, count(DISTINCT row_key) FILTER (WHERE good) AS rows_loaded,
       count(*) FILTER (WHERE NOT good) AS rows_rejected,
       count(*) FILTER (WHERE good) - count(DISTINCT row_key) FILTER (WHERE good) AS rows_duplicate
FROM {{warehouse_verdicts}} GROUP BY table_name
