SELECT id AS audit_id, table_name, row_id, count(*) FILTER (operation <> 'DELETE') OVER life AS version,
       operation_time AS valid_from, lead(operation_time) OVER life AS valid_to, lead(operation) OVER life AS ended_by,
       new_values AS row_values
FROM logged_images WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
WINDOW life AS (PARTITION BY table_name, row_id ORDER BY id) QUALIFY operation <> 'DELETE'
