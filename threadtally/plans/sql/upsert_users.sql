-- The last write of each key, or else its stored row.
SELECT * FROM (FROM users UNION ALL BY NAME FROM user_versions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, pos DESC) = 1
