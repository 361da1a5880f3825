-- Concentration from each month's actors, ranked from the busiest down.
-- uses: actor_months
WITH ranked AS (
    SELECT *, row_number() OVER downwards AS place, sum(count) OVER downwards AS reached,
           count(*) OVER whole AS n_actors, (sum(count) OVER whole)::BIGINT AS total
    FROM actor_months
    WINDOW whole AS (PARTITION BY month),
           downwards AS (PARTITION BY month ORDER BY count DESC, actor_id)
)
SELECT month, n_actors, total, max(count) / total AS top_share,
       min(place) FILTER (2 * reached >= total) AS n_for_half,
       sum(count * (n_actors + 1 - 2 * place)) / (n_actors * total) AS gini
FROM ranked
GROUP BY month, n_actors, total
