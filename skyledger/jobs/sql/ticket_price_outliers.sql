SELECT *, CASE WHEN 5 * price < median_price THEN 'LOW' WHEN price > 5 * median_price THEN 'HIGH' END AS side
FROM (
    SELECT t.id AS ticket_id, departure_airport, arrival_airport, price,
           quantile_disc(price, 0.5) OVER (PARTITION BY departure_airport, arrival_airport) AS median_price
    FROM tickets t JOIN flights f ON f.id = t.flight_id
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
)
WHERE side IS NOT NULL
