-- The newest 100 posts before the default cursor.
-- uses: posts_before
SELECT (row_number() OVER (ORDER BY posted DESC, post_id DESC))::INT AS place, *
FROM posts_before
QUALIFY place <= 100
