-- The size of each stored table.
SELECT 'users' AS table_name, count(*) AS n_rows FROM users
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'replies', count(*) FROM replies
