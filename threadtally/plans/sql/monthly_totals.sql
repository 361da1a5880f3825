-- Counted activity per month, through December 2024.
-- uses: activity_with_authors
WITH counted AS (
    FROM activity_with_authors WHERE month IS NOT NULL AND username IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(strptime(min(month), '%Y-%m'), TIMESTAMP '2024-12-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted
)
SELECT strftime(month_start, '%Y-%m') AS month, month_start,
       count(*) FILTER (type = 'post') AS n_posts, count(*) FILTER (type = 'reply') AS n_replies,
       count(type) AS total, count(DISTINCT username) AS n_names
FROM calendar LEFT JOIN counted ON counted.month = strftime(month_start, '%Y-%m')
GROUP BY month_start
