-- The stored rows of all three tables in one shape. `fields` holds all declared columns.
SELECT 'users' AS table_name, id, NULL::BIGINT AS actor_id, NULL::TIMESTAMPTZ AS posted,
       display_name AS text,
       json_array(display_name, nick_name, gender, has_profile_image, avatar) AS fields
FROM users
UNION ALL
SELECT 'posts', post_id, owner_id, posted, content,
       json_array(owner_id, user_id, posted, lang, qualifier, content, is_unread, no_comments,
                  post_type)
FROM posts
UNION ALL
SELECT 'replies', id, user_id, posted, content,
       json_array(post_id, user_id, posted, lang, qualifier, content)
FROM replies
