-- Timeline requests whose latest attempt has a bad body.
-- uses: response_bodies
SELECT account_id, page_offset, count(*) AS n_requests, max(seq) AS last_seq,
       max(seq) FILTER (good) AS answered_seq
FROM response_bodies
WHERE source = 'timeline' AND account_id IS NOT NULL
GROUP BY account_id, page_offset
HAVING NOT arg_max(good, seq)
