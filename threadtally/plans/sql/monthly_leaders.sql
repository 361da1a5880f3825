-- The first ten of each month's full ranking, with their place in the one before.
-- uses: monthly_counts
WITH ranked AS (
    SELECT *, strptime(month, '%Y-%m') AS start,
           row_number() OVER (PARTITION BY month ORDER BY count DESC, username) AS place
    FROM monthly_counts
)
SELECT a.month, a.place::INT AS rank, a.username, a.count, b.place AS previous_rank
FROM ranked a
LEFT JOIN ranked b ON b.username = a.username AND b.start = a.start - INTERVAL 1 MONTH
WHERE a.place <= 10
