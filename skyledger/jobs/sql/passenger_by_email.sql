SELECT DISTINCT r.request_seq, r.email, p.id AS passenger_id, p.first_name, p.last_name
FROM app_requests r LEFT JOIN passengers p ON p.email = r.email WHERE r.kind = 'email'
