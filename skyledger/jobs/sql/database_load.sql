SELECT r.delivery_id, r.table_name, count(*) FILTER (line_no <> 1) AS n_records, count(bad.record_id) AS n_bad,
       min(line_no) FILTER (bad.record_id IS NOT NULL) AS first_bad_line, if(n_bad = 0, 'LOADED', 'REFUSED') AS status
FROM csv_records r LEFT JOIN whole_file_faults bad ON bad.record_id = r.record_id
WHERE r.table_name IN (SELECT table_name FROM csv_layouts)
GROUP BY r.delivery_id, r.table_name
