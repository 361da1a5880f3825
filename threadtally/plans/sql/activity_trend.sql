-- Moving figures along each filled series.
-- uses: fill_months
SELECT month, username, count, count - lag(count) OVER series AS change,
       lag(count, 12) OVER series AS year_ago,
       avg(count) OVER (series ROWS 11 PRECEDING) AS mean_12,
       (sum(count) OVER series)::BIGINT AS running_total
FROM fill_months
WINDOW series AS (PARTITION BY username ORDER BY month)
