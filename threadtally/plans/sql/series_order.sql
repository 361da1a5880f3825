-- The counted names in order.
-- uses: monthly_counts
SELECT username, row_number() OVER (ORDER BY username) - 1 AS series_index,
       count(*) OVER () AS n_series, sum(count)::BIGINT AS total
FROM monthly_counts
GROUP BY username
