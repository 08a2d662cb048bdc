SELECT table_name, id, array_to_string(list_transform(texts, lambda t:
           coalesce(if(t = '' OR regexp_matches(t, '[",\r\n]'), '"' || replace(t, '"', '""') || '"', t), '')), ',')
       AS record
FROM (
    SELECT 'airports' AS table_name, id, [id::VARCHAR, name, city, country] AS texts FROM airports
    UNION ALL SELECT 'airlines', id, [id::VARCHAR, name] FROM airlines
    UNION ALL SELECT 'planes', id, [id::VARCHAR, model, manufacturer, capacity::VARCHAR, range_km::VARCHAR] FROM planes
    UNION ALL SELECT 'flights', id,
        [plane_id::VARCHAR, id::VARCHAR, flight_number, airline_id::VARCHAR, departure_airport::VARCHAR,
         arrival_airport::VARCHAR, replace(strftime(departure_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
         replace(strftime(arrival_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')] FROM flights
    UNION ALL SELECT 'passengers', id, [id::VARCHAR, first_name, last_name, email] FROM passengers
    UNION ALL SELECT 'tickets', id,
        [id::VARCHAR, flight_id::VARCHAR, passenger_id::VARCHAR, seat_number, price::VARCHAR] FROM tickets
    UNION ALL SELECT 'baggage', id, [id::VARCHAR, ticket_id::VARCHAR, weight::VARCHAR] FROM baggage
)
