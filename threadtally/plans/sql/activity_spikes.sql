-- Months more than three standard deviations above the twelve before. The margin absorbs rounding.
-- uses: fill_months
SELECT month, username, count, avg(count) OVER year_before AS baseline_mean,
       stddev_pop(count) OVER year_before AS baseline_sd
FROM fill_months
WINDOW year_before AS (PARTITION BY username ORDER BY month
                       ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER year_before = 12
    AND count >= 10 AND count - baseline_mean > 3 * baseline_sd + 1e-9
