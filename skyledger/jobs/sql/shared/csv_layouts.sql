-- The fields of each kind of CSV file.
SELECT * FROM (VALUES
    ('airports', 1, 'id', 'bigint', true, NULL, NULL),
    ('airports', 2, 'name', 'text', true, 100, NULL),
    ('airports', 3, 'city', 'text', true, 100, NULL),
    ('airports', 4, 'country', 'text', true, 100, NULL),
    ('airlines', 1, 'id', 'bigint', true, NULL, NULL),
    ('airlines', 2, 'name', 'text', true, 100, NULL),
    ('planes', 1, 'id', 'bigint', true, NULL, NULL),
    ('planes', 2, 'model', 'text', true, 100, NULL),
    ('planes', 3, 'manufacturer', 'text', true, 100, NULL),
    ('planes', 4, 'capacity', 'int', true, NULL, NULL),
    ('planes', 5, 'range_km', 'int', true, NULL, NULL),
    ('flights', 1, 'plane_id', 'bigint', false, NULL, 'planes'),
    ('flights', 2, 'id', 'bigint', true, NULL, NULL),
    ('flights', 3, 'flight_number', 'text', true, 20, NULL),
    ('flights', 4, 'airline_id', 'bigint', false, NULL, 'airlines'),
    ('flights', 5, 'departure_airport', 'bigint', false, NULL, 'airports'),
    ('flights', 6, 'arrival_airport', 'bigint', false, NULL, 'airports'),
    ('flights', 7, 'departure_time', 'timestamp', false, NULL, NULL),
    ('flights', 8, 'arrival_time', 'timestamp', false, NULL, NULL),
    ('passengers', 1, 'id', 'bigint', true, NULL, NULL),
    ('passengers', 2, 'first_name', 'text', true, 50, NULL),
    ('passengers', 3, 'last_name', 'text', true, 50, NULL),
    ('passengers', 4, 'email', 'text', true, 100, NULL),
    ('tickets', 1, 'id', 'bigint', true, NULL, NULL),
    ('tickets', 2, 'flight_id', 'bigint', false, NULL, 'flights'),
    ('tickets', 3, 'passenger_id', 'bigint', false, NULL, 'passengers'),
    ('tickets', 4, 'seat_number', 'text', true, 10, NULL),
    ('tickets', 5, 'price', 'decimal', true, 100000000, NULL),
    ('baggage', 1, 'id', 'bigint', true, NULL, NULL),
    ('baggage', 2, 'ticket_id', 'bigint', false, NULL, 'tickets'),
    ('baggage', 3, 'weight', 'decimal', true, 1000, NULL)
) AS layout(table_name, place, column_name, kind, required, bound, parent)
