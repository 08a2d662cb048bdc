SELECT id AS flight_id, capacity, coalesce(len(sales), 0) AS new_bookings, sold + new_bookings AS tickets_sold,
       if(tickets_sold < capacity, 'Available', 'Full') AS availability,
       if(sold < capacity, sales[capacity - sold], NULL) AS filled_by
FROM counted_flights LEFT JOIN (
    SELECT flight_id AS id, list_sort(list(DISTINCT request_seq)) AS sales FROM app_requests
    WHERE kind = 'book' AND passenger_id IN (SELECT id FROM passengers) GROUP BY flight_id
) USING (id)
WHERE capacity IS NOT NULL
