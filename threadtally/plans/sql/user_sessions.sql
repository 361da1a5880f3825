-- Each actor's activity, cut wherever more than 1,800 seconds pass.
-- uses: dated_activity
WITH paused AS (
    SELECT *, utc - lag(utc) OVER (PARTITION BY actor_id ORDER BY utc) AS pause FROM dated_activity
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND)
              OVER (PARTITION BY actor_id ORDER BY utc) AS sitting
    FROM paused
)
SELECT actor_id, min(posted) AS session_start, max(posted) AS session_end,
       count(*) FILTER (type = 'post') AS n_posts, count(*) FILTER (type = 'reply') AS n_replies
FROM numbered
GROUP BY actor_id, sitting
