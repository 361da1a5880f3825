-- Non-null references whose target is not stored.
SELECT reference, missing_id, count(*) AS n_rows,
       min(posted) AS first_posted, max(posted) AS last_posted
FROM (
    SELECT 'posts.owner_id' AS reference, owner_id AS missing_id, posted
    FROM posts WHERE owner_id NOT IN (SELECT id FROM users)
    UNION ALL
    SELECT 'posts.user_id', user_id, posted FROM posts WHERE user_id NOT IN (SELECT id FROM users)
    UNION ALL
    SELECT 'replies.user_id', user_id, posted
    FROM replies WHERE user_id NOT IN (SELECT id FROM users)
    UNION ALL
    SELECT 'replies.post_id', post_id, posted
    FROM replies WHERE post_id NOT IN (SELECT post_id FROM posts)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
