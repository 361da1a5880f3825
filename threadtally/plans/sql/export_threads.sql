-- Every thread in parts of 100 replies, with the post and the authors' names.
WITH placed AS (
    SELECT r.*, display_name,
           row_number() OVER (PARTITION BY post_id ORDER BY posted NULLS LAST, r.id) - 1 AS place
    FROM replies r LEFT JOIN users u ON u.id = r.user_id
    WHERE post_id IS NOT NULL
), parts AS (
    SELECT post_id, place // 100 AS part, list(id ORDER BY place) AS reply_ids,
           list(display_name ORDER BY place) AS reply_names,
           list(content ORDER BY place) AS reply_contents
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT post_id, 0, [], [], [] FROM posts ANTI JOIN replies USING (post_id)
)
SELECT parts.post_id, part, p.post_id IS NOT NULL AS has_post, display_name AS owner_name, content,
       reply_ids, reply_names, reply_contents
FROM parts LEFT JOIN posts p ON p.post_id = parts.post_id LEFT JOIN users u ON u.id = p.owner_id
