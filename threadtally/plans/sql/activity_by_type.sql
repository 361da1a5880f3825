-- Counts per month, name and type, null groups included.
-- uses: activity_with_authors
SELECT month, username, type, count(*) AS count FROM activity_with_authors GROUP BY ALL
