-- The latest valid record of each table and key.
-- uses: delivered_rows
SELECT table_name, id, actor_id, posted, text, seq, pos
FROM delivered_rows
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC) = 1
