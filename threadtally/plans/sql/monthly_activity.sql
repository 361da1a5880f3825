-- Monthly counts with each name's share.
-- uses: monthly_counts
SELECT *, count / sum(count) OVER (PARTITION BY month) AS share FROM monthly_counts
