-- The activity of stored users.
-- uses: all_activity
SELECT type, a.id, actor_id, display_name AS username, posted, month
FROM all_activity a JOIN users u ON u.id = a.actor_id
