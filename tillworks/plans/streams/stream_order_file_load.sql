SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (WHERE reason <> 'duplicate_key') AS rows_rejected,
       count(*) FILTER (WHERE reason = 'duplicate_key') AS rows_duplicate
FROM landing_lines LEFT JOIN {{load_order_quarantine}} USING (file_name, line_no)
WHERE starts_with(file_name, 'orders/') GROUP BY file_name
