SELECT file_name, line_no, coalesce(r.reason, 'duplicate_key') AS reason, line_text
FROM {{order_records}} r
QUALIFY r.reason IS NOT NULL OR row_number() OVER (PARTITION BY r.reason, line_order_id ORDER BY file_name, line_no) > 1
