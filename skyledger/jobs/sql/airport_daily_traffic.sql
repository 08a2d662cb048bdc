SELECT *, (SELECT count(*) FROM airport_movements m
           WHERE m.airport_id = daily.airport_id AND m.moment::DATE BETWEEN day - 6 AND day) AS movements_7d
FROM (
    SELECT airport_id, moment::DATE AS day, count(*) FILTER (NOT lands) AS departures,
           count(*) FILTER (lands) AS arrivals, sum(if(lands, 0, sold))::BIGINT AS departing_tickets,
           sum(if(lands, sold, 0))::BIGINT AS arriving_tickets
    FROM airport_movements GROUP BY ALL
) daily
