-- Stored replies whose id is not in the latest good response for their post.
-- uses: response_bodies
WITH latest AS (
    SELECT post_id, seq,
           [try_cast(regexp_extract(record ->> 'id', '^-?[0-9]+$') AS BIGINT)
            FOR record IN records] AS ids
    FROM response_bodies
    WHERE source = 'reply' AND good
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1
)
SELECT id, post_id, user_id, seq, len(ids) - list_count(ids) AS n_unreadable
FROM replies JOIN latest USING (post_id)
WHERE NOT list_contains(ids, id)
