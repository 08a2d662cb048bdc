SELECT 'flights' AS table_name, id, to_json(f)::VARCHAR AS row_json
FROM (SELECT * REPLACE (replace(departure_time::VARCHAR, ' ', 'T') AS departure_time,
                        replace(arrival_time::VARCHAR, ' ', 'T') AS arrival_time) FROM flights) f
UNION ALL SELECT 'passengers', id, to_json(p)::VARCHAR FROM passengers p
UNION ALL SELECT 'tickets', id, regexp_replace(to_json(t)::VARCHAR, '[^:]*$', '') || price || '}' FROM tickets t
