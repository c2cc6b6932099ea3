WITH old AS (SELECT DISTINCT user_id FROM movie_ratings WHERE rated_ts < 1577836800),
fresh AS (SELECT DISTINCT user_id FROM movie_ratings WHERE user_id NOT IN (SELECT user_id FROM old)),
keyed AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key FROM old
  UNION ALL
  SELECT user_id, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY user_id) FROM fresh
),
facts AS (SELECT DISTINCT r.* FROM movie_ratings r JOIN movies USING (movie_id))
SELECT user_id, user_key,
  count(rated_ts) FILTER (rated_ts < 1577836800) AS facts_before,
  count(rated_ts) FILTER (rated_ts >= 1577836800) AS facts_added
FROM keyed LEFT JOIN facts USING (user_id)
GROUP BY user_id, user_key
