-- Runs of consecutive active months.
-- uses: actor_months
WITH paused AS (
    SELECT *, date_diff('month', lag(month_start) OVER (PARTITION BY actor_id ORDER BY month),
                        month_start) - 1 AS idle
    FROM actor_months
), numbered AS (
    SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY actor_id ORDER BY month) AS streak
    FROM paused
)
SELECT actor_id, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS n_months,
       sum(count)::BIGINT AS n_activities, first(idle ORDER BY month)::INT AS idle_before
FROM numbered
GROUP BY actor_id, streak
