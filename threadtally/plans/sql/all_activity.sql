-- Posts by their owner and replies by their writer.
SELECT *, posted AT TIME ZONE 'UTC' AS utc, strftime(utc, '%Y-%m') AS month
FROM (
    SELECT 'post' AS type, post_id AS id, owner_id AS actor_id, posted, lang, qualifier, content
    FROM posts
    UNION ALL
    SELECT 'reply', id, user_id, posted, lang, qualifier, content FROM replies
)
