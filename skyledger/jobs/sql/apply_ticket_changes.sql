WITH latest AS (
    SELECT * FROM ticket_steps WHERE applied QUALIFY change_seq = max(change_seq) OVER (PARTITION BY ticket_id)
)
SELECT unnest(new_row), change_seq AS last_change_seq FROM latest WHERE new_row IS NOT NULL
UNION ALL SELECT *, NULL FROM tickets WHERE id NOT IN (SELECT ticket_id FROM latest)
