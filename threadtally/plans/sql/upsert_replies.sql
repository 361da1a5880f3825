-- The last write of each key, or else its stored row.
-- uses: reply_writes
SELECT * FROM (FROM replies UNION ALL BY NAME FROM reply_writes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, pos DESC) = 1
