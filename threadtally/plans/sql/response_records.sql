-- Every record of a good body, with its time and the reason why it is invalid, if it is.
-- uses: response_bodies
WITH lists AS (
    SELECT if(source = 'timeline', 'post', 'reply') AS record_type, seq, records
    FROM response_bodies
    UNION ALL
    SELECT 'user', seq, json_extract(body, '$.post_users.*')
    FROM response_bodies
    WHERE source = 'timeline' AND len(records) > 0
), declared(record_type, id_field, bigints, ints, texts) AS (
    VALUES ('user', 'id', ['id'], ['gender', 'has_profile_image'],
            ['display_name', 'nick_name', 'avatar']),
           ('post', 'post_id', ['post_id', 'owner_id', 'user_id'],
            ['is_unread', 'no_comments', 'post_type'], ['posted', 'lang', 'qualifier', 'content']),
           ('reply', 'id', ['id', 'post_id', 'user_id'], [],
            ['posted', 'lang', 'qualifier', 'content'])
), elements AS (
    SELECT record_type, seq, (generate_subscripts(records, 1) - 1)::INT AS pos,
           unnest(records) AS record
    FROM lists
)
SELECT record_type, seq, pos, record,
       bigints || ints || texts AS fields,
       try_strptime(
           regexp_extract(
               record ->> 'posted',
               '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), '
               || '(\d\d? [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d) (?:GMT|UTC)$', 1),
           '%d %b %Y %H:%M:%S') AT TIME ZONE 'UTC' AS posted,
       CASE
           WHEN NOT list_has_all(coalesce(json_keys(record), []), fields) THEN 'missing_field'
           WHEN (record ->> id_field) IS NULL THEN 'null_key'
           WHEN list_bool_or([
               (record ->> field) IS NOT NULL AND (
                   NOT regexp_full_match(record ->> field, '-?[0-9]+')
                   OR try_cast(record ->> field AS BIGINT) IS NULL
                   OR (field IN ints AND try_cast(record ->> field AS INT) IS NULL))
               FOR field IN bigints || ints]) THEN 'bad_type'
           WHEN record_type <> 'user' AND posted IS NULL THEN 'bad_timestamp'
       END AS reason
FROM elements JOIN declared USING (record_type)
