-- Ordered pairs of replier and owner.
WITH pairs AS (
    SELECT r.user_id AS replier_id, owner_id, count(*) AS n_replies,
           count(DISTINCT post_id) AS n_posts
    FROM replies r JOIN posts USING (post_id)
    WHERE r.user_id <> owner_id
    GROUP BY ALL
)
SELECT a.*, coalesce(b.n_replies, 0) AS n_replies_back,
       row_number() OVER (PARTITION BY a.owner_id
                          ORDER BY a.n_replies DESC, a.replier_id) AS replier_rank
FROM pairs a LEFT JOIN pairs b ON b.replier_id = a.owner_id AND b.owner_id = a.replier_id
