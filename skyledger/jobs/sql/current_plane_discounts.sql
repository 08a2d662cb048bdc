SELECT id AS plane_id, coalesce(len(history), 0) AS n_discounts, history[1] AS discount,
       history[2] AS previous_discount, coalesce(n_flights, 0) AS n_flights,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue
FROM planes
LEFT JOIN (SELECT plane_id, list(discount ORDER BY id DESC) FROM discounts GROUP BY 1) AS d(id, history) USING (id)
LEFT JOIN (SELECT plane_id, count(*), sum(revenue) FROM counted_flights GROUP BY 1) AS f(id, n_flights, revenue)
USING (id)
