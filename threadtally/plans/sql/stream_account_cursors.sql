-- Each account's good pages and the oldest post on them.
-- uses: response_bodies, scan_timeline
SELECT account_id, count(DISTINCT seq) FILTER (good) AS n_pages, min(posted) AS oldest,
       first(p.post_id ORDER BY posted NULLS LAST, p.post_id) AS before_id,
       strftime(min(posted) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS cursor_text,
       coalesce(arg_max(len(records) = 0, seq) FILTER (good), false) AS finished
FROM response_bodies LEFT JOIN scan_timeline p USING (seq)
WHERE source = 'timeline' AND account_id IS NOT NULL
GROUP BY account_id
