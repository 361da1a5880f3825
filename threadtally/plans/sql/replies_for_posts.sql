-- The replies to the posts before the default cursor.
-- uses: posts_before
SELECT * FROM replies WHERE post_id IN (SELECT post_id FROM posts_before)
