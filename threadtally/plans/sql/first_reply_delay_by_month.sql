-- The wait for the first answer from someone else, by the month of the post.
WITH waits AS (
    SELECT strftime(p.posted AT TIME ZONE 'UTC', '%Y-%m') AS month,
           (epoch_us(min(r.posted)) - epoch_us(p.posted)) // 1000000 AS delay
    FROM posts p
    LEFT JOIN replies r
           ON r.post_id = p.post_id AND r.user_id <> p.owner_id AND r.posted >= p.posted
    WHERE p.posted IS NOT NULL AND p.owner_id IS NOT NULL
    GROUP BY p.post_id, p.posted
)
SELECT month, count(*) AS n_posts, count(delay) AS n_answered,
       list(delay ORDER BY delay NULLS LAST)[(n_answered + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay NULLS LAST)[(9 * n_answered + 9) // 10] AS p90_seconds
FROM waits
GROUP BY month
