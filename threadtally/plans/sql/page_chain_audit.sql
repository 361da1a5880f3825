-- Each good page beside the end of the account's previous page.
-- uses: response_bodies, scan_timeline
WITH pages AS (
    SELECT seq, account_id, page_offset, count(p.post_id) AS n_posts, min(posted) AS oldest
    FROM response_bodies LEFT JOIN scan_timeline p USING (seq)
    WHERE source = 'timeline' AND good AND account_id IS NOT NULL
    GROUP BY ALL
), chained AS (
    SELECT *, strftime(lag(oldest IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY seq)
                       AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS expected_offset
    FROM pages
)
SELECT seq, account_id, n_posts, oldest, expected_offset,
       CASE WHEN page_offset IS NULL THEN 'start'
            WHEN expected_offset IS NULL THEN 'resumed'
            WHEN page_offset = expected_offset THEN 'linked'
            ELSE 'broken' END AS status
FROM chained
