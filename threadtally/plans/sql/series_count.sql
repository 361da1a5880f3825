-- The number of counted names.
-- uses: monthly_counts
SELECT count(DISTINCT username) AS n_series FROM monthly_counts
