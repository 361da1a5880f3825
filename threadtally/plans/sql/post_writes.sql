-- The distinct versions of the post log, with epoch text read as an instant.
SELECT DISTINCT * REPLACE (
    to_timestamp(try_cast(regexp_extract(posted, '^(\d{1,10})(\.\d+)?$', 1) AS BIGINT)) AS posted)
FROM post_versions
