-- Each reply's first version, with its author's name then and now.
SELECT id, user_id, seq AS first_seq,
       (SELECT display_name FROM user_versions u WHERE u.id = r.user_id AND u.seq <= r.seq
        ORDER BY u.seq DESC, u.pos DESC LIMIT 1) AS name_at_arrival,
       (SELECT display_name FROM user_versions u WHERE u.id = r.user_id
        ORDER BY u.seq DESC, u.pos DESC LIMIT 1) AS current_name
FROM (FROM reply_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, pos) = 1) r
