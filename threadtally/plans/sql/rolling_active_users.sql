-- Distinct actors in the 1, 7 and 30 days up to each day.
-- uses: dated_activity
SELECT day, count(*) FILTER (utc::DATE = day) AS n_activities,
       count(DISTINCT actor_id) FILTER (utc::DATE = day) AS active_1,
       count(DISTINCT actor_id) FILTER (utc::DATE > day - 7) AS active_7,
       count(DISTINCT actor_id) AS active_30
FROM (SELECT unnest(generate_series(min(utc)::DATE, max(utc)::DATE, INTERVAL 1 DAY))::DATE AS day
      FROM dated_activity)
LEFT JOIN dated_activity ON utc::DATE BETWEEN day - 29 AND day
GROUP BY day
