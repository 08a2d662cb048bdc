WITH RECURSIVE reaches(origin, destination) AS (
    SELECT id, id FROM airports
    UNION SELECT r.origin, k.destination FROM reaches r JOIN known_routes k ON k.origin = r.destination
), linked(origin, destination) AS (
    SELECT id, id FROM airports
    UNION SELECT l.origin, k.destination FROM linked l
    JOIN (SELECT origin, destination FROM known_routes UNION SELECT destination, origin FROM known_routes) k
    ON k.origin = l.destination
)
SELECT *
FROM (SELECT origin AS airport_id, min(destination) AS network_id, count(*) AS network_size FROM linked GROUP BY 1)
JOIN (SELECT origin AS airport_id, min(destination) AS round_trip_group, count(*) AS group_size
      FROM (SELECT origin, destination FROM reaches INTERSECT SELECT destination, origin FROM reaches) GROUP BY 1)
USING (airport_id)
