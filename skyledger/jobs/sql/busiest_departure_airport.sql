SELECT name, city
FROM (SELECT departure_airport AS id FROM flights WHERE departure_airport IS NOT NULL GROUP BY departure_airport
      QUALIFY row_number() OVER (ORDER BY count(*) DESC, departure_airport) = 1)
JOIN airports USING (id)
