-- Versions that differ from the version or stored row before them.
-- uses: post_writes
WITH compared AS (
    SELECT seq, pos, post_id, row_number() OVER arrival = 1 AS is_new, concat_ws(',',
        if(content IS DISTINCT FROM lag(content) OVER arrival, 'content', NULL),
        if(is_unread IS DISTINCT FROM lag(is_unread) OVER arrival, 'is_unread', NULL),
        if(lang IS DISTINCT FROM lag(lang) OVER arrival, 'lang', NULL),
        if(no_comments IS DISTINCT FROM lag(no_comments) OVER arrival, 'no_comments', NULL),
        if(owner_id IS DISTINCT FROM lag(owner_id) OVER arrival, 'owner_id', NULL),
        if(post_type IS DISTINCT FROM lag(post_type) OVER arrival, 'post_type', NULL),
        if(posted IS DISTINCT FROM lag(posted) OVER arrival, 'posted', NULL),
        if(qualifier IS DISTINCT FROM lag(qualifier) OVER arrival, 'qualifier', NULL),
        if(user_id IS DISTINCT FROM lag(user_id) OVER arrival, 'user_id', NULL)
    ) AS changed
    FROM (FROM posts UNION ALL BY NAME FROM post_writes)
    WINDOW arrival AS (PARTITION BY post_id ORDER BY seq NULLS FIRST, pos)
)
SELECT seq, pos, post_id, if(is_new, 'insert', 'update') AS change,
       if(is_new, '', changed) AS changed_columns
FROM compared
WHERE seq IS NOT NULL AND (is_new OR changed <> '')
