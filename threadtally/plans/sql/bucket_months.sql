-- Each version of a post or reply with its month.
-- uses: all_writes
SELECT if(table_name = 'posts', 'post', 'reply') AS type, seq, pos, id, posted,
       strftime(posted AT TIME ZONE 'UTC', '%Y-%m') AS month
FROM all_writes
WHERE table_name <> 'users'
