-- The last write of each key, or else its stored row.
-- uses: post_writes
SELECT * FROM (FROM posts UNION ALL BY NAME FROM post_writes)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC NULLS LAST, pos DESC) = 1
