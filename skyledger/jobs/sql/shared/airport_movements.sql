-- Each departure and arrival at a known airport and time.
SELECT * FROM (
    SELECT departure_airport AS airport_id, departure_time AS moment, false AS lands, sold FROM counted_flights
    UNION ALL SELECT arrival_airport, arrival_time, true, sold FROM counted_flights
)
WHERE moment IS NOT NULL AND airport_id IN (SELECT id FROM airports)
