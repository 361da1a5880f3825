-- The current rows of the logs and the versions that they replaced, per table and month.
-- uses: all_writes
SELECT table_name, coalesce(strftime(posted AT TIME ZONE 'UTC', '%Y-%m'), 'none') AS month,
       count(*) AS n_rows, sum(n_versions - 1)::BIGINT AS n_replaced, max(seq) AS max_seq
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS n_versions FROM all_writes)
WHERE current
GROUP BY ALL
