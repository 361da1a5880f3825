-- Posts before the oldest stored one, their replies and the users of their pages.
-- uses: delivered_rows, stored_rows
WITH older_posts AS (
    SELECT id
    FROM (SELECT id, arg_max(posted, (seq, pos)) AS posted
          FROM delivered_rows WHERE table_name = 'posts' GROUP BY id) d
    WHERE NOT EXISTS (
        FROM (FROM posts WHERE posted IS NOT NULL ORDER BY posted, post_id LIMIT 1) c
        WHERE (c.posted, c.post_id) <= (d.posted, d.id))
), pages AS (
    SELECT seq FROM delivered_rows WHERE table_name = 'posts' AND id IN (FROM older_posts)
)
SELECT table_name, id, d.actor_id, d.posted, d.text, s.fields IS NOT NULL AS was_stored
FROM delivered_rows d LEFT JOIN stored_rows s USING (table_name, id)
WHERE post_id IN (FROM older_posts) OR (table_name = 'users' AND seq IN (FROM pages))
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC, pos DESC) = 1
