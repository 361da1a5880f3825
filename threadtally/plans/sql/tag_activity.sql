-- Who did what and when.
-- uses: all_activity
SELECT type, id, actor_id, posted FROM all_activity
