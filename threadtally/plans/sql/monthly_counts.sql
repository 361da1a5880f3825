-- Counts per month and name of the activity that has both.
-- uses: activity_with_authors
SELECT month, username, count(*) AS count
FROM activity_with_authors
WHERE month IS NOT NULL AND username IS NOT NULL
GROUP BY ALL
