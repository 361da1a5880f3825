-- Counts by the months of Sydney beside those by UTC months.
-- uses: activity_with_authors, monthly_counts
WITH local_counts AS (
    SELECT strftime(posted AT TIME ZONE 'Australia/Sydney', '%Y-%m') AS month, username,
           count(*) AS count
    FROM activity_with_authors
    WHERE posted IS NOT NULL AND username IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, username, coalesce(l.count, 0) AS local_count, coalesce(u.count, 0) AS utc_count
FROM local_counts l FULL JOIN monthly_counts u USING (month, username)
