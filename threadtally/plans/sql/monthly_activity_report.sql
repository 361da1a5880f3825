-- The filled series, stacked by name within each month.
-- uses: fill_months
SELECT month, username, count,
       row_number() OVER upwards - 1 AS series_index,
       (sum(count) OVER upwards - count)::BIGINT AS stack_bottom,
       (sum(count) OVER upwards)::BIGINT AS stack_top,
       (sum(count) OVER (PARTITION BY month))::BIGINT AS month_total
FROM fill_months
WINDOW upwards AS (PARTITION BY month ORDER BY username)
