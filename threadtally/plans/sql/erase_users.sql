-- The last row of each key that no listed person has written in any version.
WITH listed AS (SELECT id FROM users WHERE display_name IS NULL OR display_name = 'Zuvi'),
versions AS (
    SELECT 'users' AS table_name, id, id AS actor_id, NULL::BIGINT AS post_user_id,
           display_name AS text, seq, pos
    FROM (FROM users UNION ALL BY NAME FROM user_versions)
    UNION ALL
    SELECT 'posts', post_id, owner_id, user_id, content, seq, pos
    FROM (SELECT * EXCLUDE (posted) FROM posts UNION ALL BY NAME FROM post_versions)
    UNION ALL
    SELECT 'replies', id, user_id, NULL, content, seq, pos
    FROM (SELECT * EXCLUDE (posted) FROM replies UNION ALL BY NAME FROM reply_versions)
)
SELECT table_name, versions.id, actor_id,
       CASE WHEN named.id IS NULL THEN post_user_id END AS post_user_id, text
FROM versions
LEFT JOIN listed AS author ON author.id = actor_id
LEFT JOIN listed AS named ON named.id = post_user_id
WINDOW of_key AS (PARTITION BY table_name, versions.id)
QUALIFY count(author.id) OVER of_key = 0
    AND row_number() OVER (of_key ORDER BY seq DESC NULLS LAST, pos DESC) = 1
