-- The posts before the default cursor.
SELECT * FROM posts
WHERE posted < TIMESTAMPTZ '2022-02-14 12:00:00+00'
   OR (posted = TIMESTAMPTZ '2022-02-14 12:00:00+00' AND post_id < 202068636000000)
