-- The filled series of the default names, side by side.
-- uses: fill_months
SELECT month,
       sum(if(username = 'Q.X.', count, 0))::BIGINT AS series_0,
       sum(if(username = 'Zuvi', count, 0))::BIGINT AS series_1,
       sum(if(username = 'month', count, 0))::BIGINT AS series_2,
       sum(if(username = 'nobody', count, 0))::BIGINT AS series_3,
       sum(if(username = 'zuvi', count, 0))::BIGINT AS series_4,
       sum(count)::BIGINT AS month_total
FROM fill_months
GROUP BY month
