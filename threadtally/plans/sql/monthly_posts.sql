-- Posts per month and name.
-- uses: activity_by_type
SELECT month, username, count FROM activity_by_type WHERE type = 'post'
