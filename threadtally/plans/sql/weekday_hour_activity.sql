-- Activity in each hour of the week.
-- uses: dated_activity
SELECT weekday, hour,
       count(*) FILTER (type = 'post') AS n_posts, count(*) FILTER (type = 'reply') AS n_replies,
       count(DISTINCT actor_id) AS n_actors,
       count(type) / nullif(sum(count(type)) OVER (), 0) AS share
FROM (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168))
LEFT JOIN dated_activity ON isodow(utc) = weekday AND hour(utc) = hour
GROUP BY weekday, hour
