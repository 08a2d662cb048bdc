-- The bad records when one bad record refuses its file, which may make records of other files bad.
WITH RECURSIVE bad(record_id) AS (
    (SELECT record_id FROM judged_records WHERE own_status IS NOT NULL
     UNION SELECT record_id FROM record_parents WHERE parent_record IS NULL)
    UNION
    SELECT child.record_id
    FROM (SELECT DISTINCT delivery_id, table_name FROM bad JOIN judged_records USING (record_id))
    JOIN judged_records refused USING (delivery_id, table_name)
    JOIN record_parents child ON child.parent_record = refused.record_id
)
SELECT record_id, delivery_id, table_name FROM bad JOIN judged_records USING (record_id)
