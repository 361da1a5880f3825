-- Activity with an actor and a time.
-- uses: all_activity
SELECT *, date_trunc('month', utc) AS month_start
FROM all_activity
WHERE actor_id IS NOT NULL AND posted IS NOT NULL
