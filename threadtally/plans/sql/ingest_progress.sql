-- The archive's figures after each page.
-- uses: all_writes
SELECT DISTINCT seq AS batch_id,
       count(DISTINCT id) FILTER (table_name = 'users') OVER so_far AS n_users,
       count(DISTINCT id) FILTER (table_name = 'posts') OVER so_far AS n_posts,
       count(DISTINCT id) FILTER (table_name = 'replies') OVER so_far AS n_replies,
       min(posted) FILTER (table_name = 'posts') OVER so_far AS oldest,
       max(posted) FILTER (table_name = 'posts') OVER so_far AS newest
FROM all_writes
WINDOW so_far AS (ORDER BY seq RANGE UNBOUNDED PRECEDING)
