-- Each month of the report in lists of 1,000 names.
-- uses: monthly_activity_report
SELECT month, series_index // 1000 AS block,
       list(username ORDER BY username) AS usernames, list(count ORDER BY username) AS counts
FROM monthly_activity_report
GROUP BY ALL
