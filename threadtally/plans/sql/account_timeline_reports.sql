-- Per account, month and name: the posts on its pages and their replies. Idle months are filled in.
-- uses: delivered_rows
WITH latest AS (
    FROM delivered_rows
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC) = 1
), seen AS (
    SELECT DISTINCT account_id, post_id
    FROM delivered_rows JOIN timeline_responses USING (seq)
    WHERE table_name = 'posts' AND account_id IS NOT NULL
), counts AS (
    SELECT account_id, date_trunc('month', a.posted AT TIME ZONE 'UTC') AS month_start,
           u.text AS username, count(*) AS count
    FROM seen JOIN latest a USING (post_id)
    JOIN latest u ON u.table_name = 'users' AND u.id = a.actor_id
    WHERE u.text IS NOT NULL AND a.posted < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY ALL
), calendars AS (
    SELECT account_id,
           unnest(generate_series(min(month_start), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))
               AS month_start
    FROM counts GROUP BY account_id
)
SELECT account_id, strftime(month_start, '%Y-%m') AS month, username, coalesce(count, 0) AS count
FROM calendars LEFT JOIN counts USING (account_id, month_start)
