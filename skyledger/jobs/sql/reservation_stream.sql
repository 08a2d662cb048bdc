SELECT request_seq, flight_id, seat_number, status, ticket_id FROM decided_reservations
