WITH latest AS (
    SELECT * FROM airport_steps WHERE applied QUALIFY change_seq = max(change_seq) OVER (PARTITION BY airport_id)
)
SELECT unnest(new_row), change_seq AS last_change_seq FROM latest WHERE new_row IS NOT NULL
UNION ALL SELECT *, NULL FROM airports WHERE id NOT IN (SELECT airport_id FROM latest)
