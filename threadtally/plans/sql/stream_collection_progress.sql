-- The size and time range of the stored archive after all valid records have been merged in.
-- uses: refresh_archive
SELECT count(*) FILTER (table_name = 'users') AS n_users,
       count(*) FILTER (table_name = 'posts') AS n_posts,
       count(*) FILTER (table_name = 'replies') AS n_replies,
       min(posted) FILTER (table_name = 'posts') AS oldest,
       max(posted) FILTER (table_name = 'posts') AS newest
FROM refresh_archive
