-- Each key's row from the last source that has it, and whether the sources agree.
-- uses: stored_rows, delivered_rows, post_writes, reply_writes
WITH logged_rows AS (
    SELECT 'users' AS table_name, id, NULL::BIGINT AS actor_id, NULL::TIMESTAMPTZ AS posted,
           display_name AS text, seq, pos,
           json_array(display_name, nick_name, gender, has_profile_image, avatar) AS fields
    FROM user_versions
    UNION ALL
    SELECT 'posts', post_id, owner_id, posted, content, seq, pos,
           json_array(owner_id, user_id, posted, lang, qualifier, content, is_unread, no_comments,
                      post_type)
    FROM post_writes
    UNION ALL
    SELECT 'replies', id, user_id, posted, content, seq, pos,
           json_array(post_id, user_id, posted, lang, qualifier, content)
    FROM reply_writes
), candidates AS (
    FROM (
        SELECT *, 1 AS place FROM stored_rows
        UNION ALL BY NAME SELECT *, 2 AS place FROM delivered_rows
        UNION ALL BY NAME SELECT *, 3 AS place FROM logged_rows
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, id, place ORDER BY seq DESC, pos DESC) = 1
)
SELECT table_name, id, actor_id, posted, text, ['stored', 'landed', 'logged'][place] AS source,
       (count(*) OVER same_key)::INT AS n_sources,
       count(DISTINCT fields::VARCHAR) OVER same_key > 1 AS conflict
FROM candidates
WINDOW same_key AS (PARTITION BY table_name, id)
QUALIFY place = max(place) OVER same_key
