-- Each activity counted once at each of six levels.
-- uses: dated_activity
SELECT level,
       CASE WHEN level = 'month' THEN month WHEN level LIKE 'year%' THEN month[:4] END AS period,
       if(level LIKE '%lang%', lang, NULL) AS lang,
       if(level LIKE '%qualifier', qualifier, NULL) AS qualifier,
       count(*) FILTER (type = 'post') AS n_posts, count(*) FILTER (type = 'reply') AS n_replies,
       count(DISTINCT actor_id) AS n_actors
FROM (SELECT *, unnest(['total', 'year', 'month', 'year_lang', 'year_qualifier',
                        'lang_qualifier']) AS level
      FROM dated_activity)
GROUP BY 1, 2, 3, 4
