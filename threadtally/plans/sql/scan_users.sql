-- Every valid user record.
-- uses: response_records
SELECT seq, pos,
       (record ->> 'id')::BIGINT AS id,
       record ->> 'display_name' AS display_name,
       record ->> 'nick_name' AS nick_name,
       (record ->> 'gender')::INT AS gender,
       (record ->> 'has_profile_image')::INT AS has_profile_image,
       record ->> 'avatar' AS avatar
FROM response_records
WHERE record_type = 'user' AND reason IS NULL
