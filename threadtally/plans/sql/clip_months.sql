-- The monthly counts through May 2024.
-- uses: monthly_counts
SELECT * FROM monthly_counts WHERE month <= '2024-05'
