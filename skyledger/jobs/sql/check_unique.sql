SELECT table_name, column_name, if(column_name = 'id', 'primary_key', 'unique') AS rule, held AS value,
       count(*) AS n_rows
FROM (SELECT *, CASE column_name WHEN 'id' THEN number::VARCHAR WHEN 'email' THEN value END AS held FROM record_fields)
WHERE held IS NOT NULL GROUP BY ALL HAVING count(*) > 1
