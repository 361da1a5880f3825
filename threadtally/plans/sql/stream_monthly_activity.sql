-- Counts of the logs' current rows under current names.
-- uses: all_writes
SELECT strftime(a.posted AT TIME ZONE 'UTC', '%Y-%m') AS month, u.display_name AS username,
       count(*) AS count
FROM all_writes a JOIN all_writes u ON u.table_name = 'users' AND u.id = a.actor_id
WHERE a.current AND u.current AND a.posted IS NOT NULL AND u.display_name IS NOT NULL
GROUP BY ALL
