-- The actors of each cohort that are active at each age.
-- uses: actor_months
WITH states AS (
    SELECT min(month_start) AS began, list(month_start) AS months,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM actor_months),
                                  INTERVAL 1 MONTH)) AS start
    FROM actor_months
    GROUP BY actor_id
)
SELECT strftime(began, '%Y-%m') AS cohort, date_diff('month', began, start)::INT AS age,
       count(*) AS cohort_size, count(*) FILTER (list_contains(months, start)) AS n_active,
       n_active / cohort_size AS retention
FROM states
GROUP BY began, start
