-- Users whose name somebody else has too.
-- uses: dated_activity
SELECT u.id AS user_id, display_name AS username, count(*) OVER namesakes AS n_namesakes,
       count(actor_id) AS n_activities,
       count(actor_id) / nullif(sum(count(actor_id)) OVER namesakes, 0) AS share
FROM users u LEFT JOIN dated_activity ON actor_id = u.id
WHERE display_name IS NOT NULL
GROUP BY u.id, display_name
WINDOW namesakes AS (PARTITION BY display_name)
QUALIFY n_namesakes > 1
