-- Every valid post record.
-- uses: response_records
SELECT seq, pos,
       (record ->> 'post_id')::BIGINT AS post_id,
       (record ->> 'owner_id')::BIGINT AS owner_id,
       (record ->> 'user_id')::BIGINT AS user_id,
       posted,
       record ->> 'lang' AS lang,
       record ->> 'qualifier' AS qualifier,
       record ->> 'content' AS content,
       (record ->> 'is_unread')::INT AS is_unread,
       (record ->> 'no_comments')::INT AS no_comments,
       (record ->> 'post_type')::INT AS post_type
FROM response_records
WHERE record_type = 'post' AND reason IS NULL
