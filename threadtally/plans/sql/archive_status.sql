-- Table sizes, the range of post times and the resume cursor.
SELECT (SELECT count(*) FROM users) AS n_users, count(*) AS n_posts,
       (SELECT count(*) FROM replies) AS n_replies, min(posted) AS oldest, max(posted) AS newest,
       min(post_id) FILTER (posted = (SELECT min(posted) FROM posts)) AS before_id,
       strftime(min(posted) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS cursor_text
FROM posts
