-- Each post's time as cursor text.
SELECT post_id, posted, strftime(posted AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS cursor_text
FROM posts
