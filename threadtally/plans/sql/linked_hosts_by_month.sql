-- The hosts of absolute web links.
-- uses: dated_activity
SELECT month, lower(host) AS host, count(*) AS n_links, count(DISTINCT actor_id) AS n_actors
FROM (SELECT month, actor_id,
             unnest(regexp_extract_all(content, 'href="https?://([A-Za-z0-9.-]+)', 1)) AS host
      FROM dated_activity)
GROUP BY 1, 2
