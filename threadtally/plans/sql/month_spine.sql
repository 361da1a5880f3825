-- The months from the first counted one through May 2024.
-- uses: monthly_counts
SELECT strftime(start, '%Y-%m') AS month, start::DATE AS month_start
FROM (SELECT unnest(generate_series(strptime(min(month), '%Y-%m'), TIMESTAMP '2024-05-01',
                                    INTERVAL 1 MONTH)) AS start
      FROM monthly_counts)
