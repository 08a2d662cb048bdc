WITH shown AS (
    SELECT *, if(member = 'price' AND is_number, try_cast(spelling AS DECIMAL(38, 2))::VARCHAR, spelling) AS text
    FROM image_members
)
SELECT e.id AS audit_id, e.table_name, e.row_id, e.user_name, member AS column_name,
       max(text) FILTER (side = 'old') AS old_value, max(text) FILTER (side = 'new') AS new_value
FROM logged_images e JOIN shown ON holder = e.id AND side <> 'stored'
WHERE e.operation = 'UPDATE' AND e.old_image IS NOT NULL AND e.new_image IS NOT NULL
GROUP BY ALL HAVING max(meaning) FILTER (side = 'old') IS DISTINCT FROM max(meaning) FILTER (side = 'new')
