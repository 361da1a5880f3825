-- Every valid reply record.
-- uses: response_records
SELECT seq, pos,
       (record ->> 'id')::BIGINT AS id,
       (record ->> 'post_id')::BIGINT AS post_id,
       (record ->> 'user_id')::BIGINT AS user_id,
       posted,
       record ->> 'lang' AS lang,
       record ->> 'qualifier' AS qualifier,
       record ->> 'content' AS content
FROM response_records
WHERE record_type = 'reply' AND reason IS NULL
