-- Each data record with the status that it has before foreign keys are checked, or null.
WITH good AS (
    SELECT record_id, table_name, max(number) FILTER (column_name = 'id') AS row_id,
           map(list(column_name), list(value)) AS field
    FROM record_fields GROUP BY ALL HAVING count(rule) = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY record_id) > 1
              OR table_name = 'passengers' AND row_number() OVER (PARTITION BY field['email'] ORDER BY record_id) > 1
              AS repeats
    FROM good
)
SELECT record_id, delivery_id, table_name, line_no, row_id, field,
       CASE WHEN malformed THEN 'MALFORMED' WHEN row_id IS NULL THEN 'BAD_VALUE' WHEN repeats THEN 'DUPLICATE' END
           AS own_status
FROM split_records LEFT JOIN ranked USING (record_id, table_name)
