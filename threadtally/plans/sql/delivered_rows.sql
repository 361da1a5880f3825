-- The valid records of all three tables in one shape. `fields` holds all declared columns.
-- uses: scan_users, scan_timeline, scan_replies
SELECT 'users' AS table_name, id, NULL::BIGINT AS actor_id, NULL::TIMESTAMPTZ AS posted,
       display_name AS text, seq, pos, NULL::BIGINT AS post_id,
       json_array(display_name, nick_name, gender, has_profile_image, avatar) AS fields
FROM scan_users
UNION ALL
SELECT 'posts', post_id, owner_id, posted, content, seq, pos, post_id,
       json_array(owner_id, user_id, posted, lang, qualifier, content, is_unread, no_comments,
                  post_type)
FROM scan_timeline
UNION ALL
SELECT 'replies', id, user_id, posted, content, seq, pos, post_id,
       json_array(post_id, user_id, posted, lang, qualifier, content)
FROM scan_replies
