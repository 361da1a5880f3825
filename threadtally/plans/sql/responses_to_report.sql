-- The filled monthly counts of a freshly collected archive, through December 2024.
-- uses: collect_archive
WITH counts AS (
    SELECT strftime(a.posted AT TIME ZONE 'UTC', '%Y-%m') AS month, u.text AS username,
           count(*) AS count
    FROM collect_archive a JOIN collect_archive u ON u.table_name = 'users' AND u.id = a.actor_id
    WHERE u.text IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT username, strftime(unnest(generate_series(
               (SELECT strptime(min(month), '%Y-%m') FROM counts),
               TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM (SELECT DISTINCT username FROM counts)
)
SELECT month, username, coalesce(count, 0) AS count
FROM cells LEFT JOIN counts USING (month, username)
