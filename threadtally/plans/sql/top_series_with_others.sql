-- The filled series of the 19 busiest names, and of the rest together.
-- uses: fill_months
WITH ranks AS (
    SELECT username, row_number() OVER (ORDER BY sum(count) DESC, username) AS place
    FROM fill_months
    GROUP BY username
    HAVING sum(count) > 0
)
SELECT month, least(place, 20)::INT AS series, if(place < 20, ranks.username, NULL) AS username,
       sum(count)::BIGINT AS count
FROM fill_months JOIN ranks USING (username)
GROUP BY 1, 2, 3
