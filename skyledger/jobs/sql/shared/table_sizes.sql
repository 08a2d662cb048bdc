-- The number of rows and the largest id of each stored table.
SELECT 'airports' AS table_name, count(*) AS row_count, max(id) AS largest_id FROM airports
UNION ALL SELECT 'airlines', count(*), max(id) FROM airlines
UNION ALL SELECT 'planes', count(*), max(id) FROM planes
UNION ALL SELECT 'flights', count(*), max(id) FROM flights
UNION ALL SELECT 'passengers', count(*), max(id) FROM passengers
UNION ALL SELECT 'tickets', count(*), max(id) FROM tickets
UNION ALL SELECT 'baggage', count(*), max(id) FROM baggage
UNION ALL SELECT 'discounts', count(*), max(id) FROM discounts
UNION ALL SELECT 'audit_log', count(*), max(id) FROM audit_log
