SELECT table_name, column_name, rule, coalesce(value, '') AS value, count(*) AS n_rows
FROM record_fields WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, '*', 'malformed', raw_text, count(*) FROM split_records WHERE malformed GROUP BY ALL
