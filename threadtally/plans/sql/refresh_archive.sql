-- The stored rows after all valid records have been merged in.
-- uses: delivered_rows, stored_rows
WITH merged AS (
    FROM (FROM delivered_rows UNION ALL BY NAME FROM stored_rows)
    QUALIFY row_number() OVER (PARTITION BY table_name, id
                               ORDER BY seq DESC NULLS LAST, pos DESC) = 1
)
SELECT table_name, id, m.actor_id, m.posted, m.text,
       CASE WHEN s.fields IS NULL THEN 'inserted'
            WHEN s.fields = m.fields THEN 'unchanged'
            ELSE 'updated' END AS change
FROM merged m LEFT JOIN stored_rows s USING (table_name, id)
