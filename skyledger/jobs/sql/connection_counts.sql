SELECT id AS flight_id,
       (SELECT count(*) FROM flights o WHERE o.id <> f.id AND o.departure_airport = f.arrival_airport)
           AS onward_flights,
       (SELECT count(*) FROM flights o WHERE o.id <> f.id AND o.arrival_airport = f.departure_airport)
           AS feeder_flights,
       (SELECT count(*) FROM flights o WHERE o.id <> f.id AND o.departure_airport = f.arrival_airport
                                         AND o.departure_time > f.arrival_time) AS later_onward_flights
FROM flights f
