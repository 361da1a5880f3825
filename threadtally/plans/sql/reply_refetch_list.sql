-- Delivered posts without a good reply response after their last delivery.
-- uses: response_bodies, scan_timeline
SELECT p.post_id, last_seq, count(r.seq) AS n_requests,
       CASE WHEN count(r.seq) = 0 THEN 'never_asked'
            WHEN NOT bool_or(good) THEN 'failed'
            ELSE 'stale' END AS reason
FROM (SELECT post_id, max(seq) AS last_seq FROM scan_timeline GROUP BY post_id) p
LEFT JOIN response_bodies r ON r.source = 'reply' AND r.post_id = p.post_id
GROUP BY p.post_id, last_seq
HAVING count(*) FILTER (good AND r.seq > last_seq) = 0
