-- The cells in which a full recount after the writes differs from the one before.
-- uses: monthly_counts, upsert_users, upsert_posts, upsert_replies
WITH recount AS (
    SELECT strftime(posted AT TIME ZONE 'UTC', '%Y-%m') AS month, display_name AS username,
           count(*) AS count
    FROM (SELECT owner_id AS id, posted FROM upsert_posts
          UNION ALL SELECT user_id, posted FROM upsert_replies)
    JOIN upsert_users USING (id)
    WHERE posted IS NOT NULL AND display_name IS NOT NULL
    GROUP BY ALL
)
SELECT month, username, coalesce(o.count, 0) AS old_count, coalesce(n.count, 0) AS new_count
FROM monthly_counts o FULL JOIN recount n USING (month, username)
WHERE old_count <> new_count
