SELECT (SELECT coalesce(max(id), 0) FROM audit_log) + row_number() OVER (ORDER BY change_seq) AS id,
       change_seq, table_name, operation, changed_at AS operation_time, user_name,
       regexp_replace(to_json(old_row)::VARCHAR, '[^:]*$', '') || old_row.price || '}' AS old_values,
       regexp_replace(to_json(new_row)::VARCHAR, '[^:]*$', '') || new_row.price || '}' AS new_values
FROM ticket_steps WHERE applied
