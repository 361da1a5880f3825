-- Each actor's state in every month from their first to the archive's last.
-- uses: actor_months
WITH states AS (
    SELECT min(month_start) AS began, list(month_start) AS months,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM actor_months),
                                  INTERVAL 1 MONTH)) AS start
    FROM actor_months
    GROUP BY actor_id
)
SELECT strftime(start, '%Y-%m') AS month,
       count(*) FILTER (is_active) AS n_active,
       count(*) FILTER (start = began) AS n_new,
       count(*) FILTER (is_active AND was_active) AS n_retained,
       count(*) FILTER (is_active AND NOT was_active AND start > began) AS n_returned,
       count(*) FILTER (was_active AND NOT is_active) AS n_lapsed
FROM (SELECT *, list_contains(months, start) AS is_active,
             list_contains(months, start - INTERVAL 1 MONTH) AS was_active
      FROM states)
GROUP BY start
