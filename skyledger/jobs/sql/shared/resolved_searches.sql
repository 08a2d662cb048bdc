-- Each search request with the airports that its names stand for, and its outcome.
SELECT *, CASE WHEN asked_departure <> '' AND asked_arrival <> '' AND (n_departures > 1 OR n_arrivals > 1)
                   THEN 'AMBIGUOUS'
               WHEN n_departures = 1 AND n_arrivals = 1 THEN 'ROUTE'
               WHEN asked_number <> '' THEN 'NUMBER'
               ELSE 'NO_CRITERION' END AS outcome
FROM (SELECT DISTINCT request_seq, passenger_id, coalesce(flight_number, '') AS asked_number,
             coalesce(departure_name, '') AS asked_departure, coalesce(arrival_name, '') AS asked_arrival
      FROM app_requests WHERE kind = 'search'),
     LATERAL (SELECT count(*) AS n_departures, if(count(*) = 1, min(id), NULL) AS departure_id
              FROM airports WHERE name = asked_departure AND name <> ''),
     LATERAL (SELECT count(*) AS n_arrivals, if(count(*) = 1, min(id), NULL) AS arrival_id
              FROM airports WHERE name = asked_arrival AND name <> '')
