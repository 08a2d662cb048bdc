SELECT table_name, coalesce(largest_id, 0) + 1 AS next_id FROM table_sizes
