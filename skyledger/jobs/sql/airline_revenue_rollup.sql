SELECT ['MONTH', 'AIRLINE', 'TOTAL'][1 + grouping(airline_id) + grouping(month)] AS level, airline_id, month,
       count(*) AS n_flights, count(*) FILTER (sold >= capacity) AS full_flights,
       coalesce(sum(capacity), 0)::BIGINT AS seats, coalesce(sum(sold), 0)::BIGINT AS n_tickets,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue, sum(sold) / nullif(sum(capacity), 0) AS load_factor
FROM (SELECT *, date_trunc('month', departure_time)::DATE AS month FROM counted_flights)
WHERE capacity IS NOT NULL AND airline_id IN (SELECT id FROM airlines)
GROUP BY ROLLUP (airline_id, month)
