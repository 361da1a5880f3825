-- Responses per feed and hour.
-- uses: response_bodies
SELECT source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_responses, count(*) FILTER (NOT good) AS n_bad,
       count(*) FILTER (len(records) = 0) AS n_empty,
       coalesce(sum(len(records)), 0)::BIGINT AS n_records
FROM response_bodies
WHERE fetched_at IS NOT NULL
GROUP BY ALL
