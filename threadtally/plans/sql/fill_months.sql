-- Every calendar month of every counted name.
-- uses: monthly_counts, month_spine
SELECT month, username, coalesce(count, 0) AS count
FROM (SELECT username, unnest((SELECT list(month) FROM month_spine)) AS month
      FROM (SELECT DISTINCT username FROM monthly_counts))
LEFT JOIN monthly_counts USING (month, username)
