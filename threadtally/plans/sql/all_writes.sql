-- The distinct versions of all three logs in one shape, with the current one of each key marked.
-- uses: post_writes, reply_writes
SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC) = 1 AS current
FROM (
    SELECT DISTINCT 'users' AS table_name, id, display_name, seq, pos FROM user_versions
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, post_id AS id, post_id, owner_id AS actor_id, posted, seq, pos
    FROM post_writes
    UNION ALL BY NAME
    SELECT 'replies' AS table_name, id, post_id, user_id AS actor_id, posted, seq, pos
    FROM reply_writes
)
