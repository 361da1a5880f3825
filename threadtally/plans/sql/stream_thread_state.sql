-- The threads that the logs' current rows make up.
-- uses: all_writes
SELECT post_id, bool_or(table_name = 'posts') AS has_post,
       max(actor_id) FILTER (table_name = 'posts') AS owner_id,
       count(*) FILTER (table_name = 'replies') AS n_replies,
       count(DISTINCT actor_id) FILTER (table_name = 'replies') AS n_repliers,
       max(posted) FILTER (table_name = 'replies') AS last_reply_at
FROM all_writes
WHERE current AND post_id IS NOT NULL
GROUP BY post_id
