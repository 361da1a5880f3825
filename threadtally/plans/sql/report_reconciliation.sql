-- All activity by why it is dropped from the report of May 2024, or counted.
-- uses: all_activity
WITH classified AS (
    SELECT type, actor_id,
           CASE WHEN actor_id IS NULL THEN 'no_actor'
                WHEN u.id IS NULL THEN 'unknown_actor'
                WHEN display_name IS NULL THEN 'no_name'
                WHEN posted IS NULL THEN 'no_time'
                WHEN month > '2024-05' THEN 'after_as_of'
                ELSE 'counted' END AS outcome
    FROM all_activity LEFT JOIN users u ON u.id = actor_id
), outcomes AS (
    SELECT type, unnest(['no_actor', 'unknown_actor', 'no_name', 'no_time', 'after_as_of',
                         'counted']) AS outcome
    FROM (VALUES ('post'), ('reply')) types(type)
)
SELECT type, outcome, count(classified.type) AS n_rows, count(DISTINCT actor_id) AS n_actors
FROM outcomes LEFT JOIN classified USING (type, outcome)
GROUP BY ALL
