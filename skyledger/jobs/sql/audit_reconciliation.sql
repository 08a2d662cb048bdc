WITH contents AS (
    SELECT m.table_name, holder, side, list([member, meaning] ORDER BY member) AS content
    FROM image_members m JOIN csv_layouts c ON c.table_name = m.table_name AND c.column_name = member GROUP BY ALL
), entries AS (
    SELECT e.id, e.table_name, row_id, n.content,
           row_number() OVER life > 1 AND o.content IS DISTINCT FROM lag(n.content) OVER life AS breaks
    FROM logged_images e
    LEFT JOIN contents o ON o.side = 'old' AND o.holder = e.id
    LEFT JOIN contents n ON n.side = 'new' AND n.holder = e.id
    WHERE e.table_name IN ('airports', 'passengers', 'tickets')
    WINDOW life AS (PARTITION BY e.table_name, row_id ORDER BY e.id)
), summed AS (
    SELECT table_name, row_id, count(*) AS n_entries, count(*) FILTER (breaks) AS n_breaks,
           last(content ORDER BY id) AS logged
    FROM entries GROUP BY ALL
)
SELECT r.table_name, row_id, n_entries, n_breaks,
       CASE WHEN logged IS NOT DISTINCT FROM s.content THEN 'MATCH' WHEN s.content IS NULL THEN 'MISSING'
            WHEN logged IS NULL THEN 'NOT_DELETED' ELSE 'DIFFERS' END AS status
FROM summed r LEFT JOIN contents s ON s.side = 'stored' AND s.table_name = r.table_name AND s.holder = row_id
