-- Each post with its replies.
SELECT post_id, owner_id, count(r.id) AS n_replies, count(DISTINCT r.user_id) AS n_repliers,
       count(*) FILTER (r.user_id = owner_id) AS n_owner_replies,
       first(r.id ORDER BY r.posted, r.id) FILTER (r.posted IS NOT NULL) AS first_reply_id,
       min(r.posted) AS first_reply_at, max(r.posted) AS last_reply_at
FROM posts LEFT JOIN replies r USING (post_id)
GROUP BY post_id, owner_id
