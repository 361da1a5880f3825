-- Runs of versions with the same display name.
WITH marked AS (
    SELECT *, lag(seq) OVER arrival IS NULL
              OR lag(display_name) OVER arrival IS DISTINCT FROM display_name AS opens
    FROM (SELECT DISTINCT * FROM user_versions)
    WINDOW arrival AS (PARTITION BY id ORDER BY seq, pos)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY seq, pos) AS period_no
    FROM marked
)
SELECT id, period_no, display_name, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY id ORDER BY period_no) AS to_seq, count(*) AS n_versions
FROM numbered
GROUP BY id, period_no, display_name
