-- The audit entries of the airport changes that take effect.
SELECT (SELECT coalesce(max(id), 0) FROM audit_log) + row_number() OVER (ORDER BY change_seq) AS id,
       change_seq, table_name, operation, changed_at AS operation_time, user_name,
       to_json(old_row)::VARCHAR AS old_values, to_json(new_row)::VARCHAR AS new_values
FROM airport_steps WHERE applied
