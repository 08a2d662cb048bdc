WITH RECURSIVE orphans(record_id) AS (
    SELECT record_id FROM record_parents WHERE parent_record IS NULL
    UNION SELECT child.record_id FROM orphans JOIN record_parents child ON child.parent_record = orphans.record_id
)
SELECT record_id, table_name, row_id,
       coalesce(own_status, if(record_id IN (SELECT record_id FROM orphans), 'ORPHAN', 'LOADED')) AS status
FROM judged_records
