SELECT table_name, column_name, 'foreign_key' AS rule, missing::VARCHAR AS value, count(*) AS n_rows
FROM (
    SELECT 'flights', 'plane_id', plane_id FROM flights WHERE plane_id NOT IN (SELECT id FROM planes)
    UNION ALL SELECT 'flights', 'airline_id', airline_id FROM flights WHERE airline_id NOT IN (SELECT id FROM airlines)
    UNION ALL SELECT 'flights', 'departure_airport', departure_airport FROM flights
              WHERE departure_airport NOT IN (SELECT id FROM airports)
    UNION ALL SELECT 'flights', 'arrival_airport', arrival_airport FROM flights
              WHERE arrival_airport NOT IN (SELECT id FROM airports)
    UNION ALL SELECT 'tickets', 'flight_id', flight_id FROM tickets WHERE flight_id NOT IN (SELECT id FROM flights)
    UNION ALL SELECT 'tickets', 'passenger_id', passenger_id FROM tickets
              WHERE passenger_id NOT IN (SELECT id FROM passengers)
    UNION ALL SELECT 'baggage', 'ticket_id', ticket_id FROM baggage WHERE ticket_id NOT IN (SELECT id FROM tickets)
    UNION ALL SELECT 'discounts', 'plane_id', plane_id FROM discounts WHERE plane_id NOT IN (SELECT id FROM planes)
) AS dangling(table_name, column_name, missing)
WHERE missing IS NOT NULL GROUP BY ALL
