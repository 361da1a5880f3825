-- Runs of at least three reply events that lie at most 1,800 seconds apart.
-- uses: reply_writes
WITH paused AS (
    SELECT *,
           epoch(posted) - lag(epoch(posted)) OVER (PARTITION BY post_id ORDER BY posted) AS pause
    FROM (SELECT DISTINCT id, post_id, posted FROM reply_writes)
    WHERE post_id IS NOT NULL AND posted IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY post_id ORDER BY posted) AS burst
    FROM paused
)
SELECT post_id, min(posted) AS burst_start, max(posted) AS burst_end, count(*) AS n_events
FROM numbered
GROUP BY post_id, burst
HAVING count(*) >= 3
