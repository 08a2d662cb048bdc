WITH versions AS (
    SELECT passenger_id AS id, first_name, last_name, email, change_seq FROM row_changes
    WHERE table_name = 'passengers' AND operation IN ('INSERT', 'UPDATE') AND passenger_id IS NOT NULL
      AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
    UNION ALL SELECT *, NULL FROM passengers
), merged AS (
    SELECT * EXCLUDE (change_seq) FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT m.*, CASE WHEN p.id IS NULL THEN 'INSERTED' WHEN m = p THEN 'UNCHANGED' ELSE 'UPDATED' END AS action,
       count(*) OVER (PARTITION BY m.email) > 1 AS email_shared
FROM merged m LEFT JOIN passengers p ON p.id = m.id
