-- Each stored user's activity.
-- uses: all_activity
SELECT u.id AS user_id, display_name AS username,
       count(*) FILTER (type = 'post') AS n_posts, count(*) FILTER (type = 'reply') AS n_replies,
       min(posted) AS first_posted, max(posted) AS last_posted,
       count(DISTINCT month) AS active_months,
       (SELECT lang FROM all_activity own WHERE own.actor_id = u.id AND lang IS NOT NULL
        GROUP BY lang ORDER BY count(*) DESC, lang LIMIT 1) AS main_lang
FROM users u LEFT JOIN all_activity ON actor_id = u.id
GROUP BY u.id, display_name
