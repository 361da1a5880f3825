-- The timeline in pages of 100.
WITH placed AS (
    SELECT posted, post_id,
           (row_number() OVER (ORDER BY posted DESC, post_id DESC) - 1) // 100 + 1 AS page_no
    FROM posts
    WHERE posted IS NOT NULL
), pages AS (
    SELECT page_no, count(*) AS n_posts, max(posted) AS newest, min(posted) AS oldest,
           arg_min(post_id, (posted, post_id)) AS before_id
    FROM placed
    GROUP BY page_no
)
SELECT *, strftime(oldest AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS cursor_text,
       (SELECT count(*) FROM placed p
        WHERE p.posted = pages.oldest AND p.page_no > pages.page_no) AS n_tied_after
FROM pages
