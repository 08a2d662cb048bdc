-- Each non-null foreign key, with the one record that could supply its parent row.
SELECT f.record_id, p.record_id AS parent_record
FROM record_fields f
LEFT JOIN judged_records p ON p.table_name = f.parent AND p.row_id = f.number AND p.own_status IS NULL
WHERE f.parent IS NOT NULL AND f.number IS NOT NULL
