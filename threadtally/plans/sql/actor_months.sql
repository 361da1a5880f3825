-- Each actor's number of activities in their active months.
-- uses: dated_activity
SELECT actor_id, month, month_start, count(*) AS count FROM dated_activity GROUP BY ALL
