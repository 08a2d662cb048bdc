SELECT avg(row_count) AS avg_records_per_table FROM table_sizes
