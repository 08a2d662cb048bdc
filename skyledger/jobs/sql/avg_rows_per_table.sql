SELECT avg(row_count) AS avg_count FROM table_sizes
