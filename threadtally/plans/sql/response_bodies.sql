-- Each response once, with whether its body is good and, if so, its array of records.
WITH responses AS (
    SELECT DISTINCT 'timeline' AS source, *, '$.posts' AS path FROM timeline_responses
    UNION ALL BY NAME
    SELECT DISTINCT 'reply' AS source, *, '$.responses' AS path FROM reply_responses
), parsed AS (
    SELECT * REPLACE (CASE WHEN json_valid(body) THEN body::JSON END AS body) FROM responses
)
SELECT *,
       coalesce(json_type(body, path) = 'ARRAY'
                AND (source = 'reply' OR json_exists(body, '$.post_users')), false) AS good,
       CASE WHEN good THEN json_extract(json_extract(body, path), '$[*]') END AS records
FROM parsed
