SELECT * FROM decided_reservations
