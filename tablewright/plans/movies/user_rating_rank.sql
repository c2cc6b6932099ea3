-- Users ranked by number of ratings, ties sharing a rank.
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
SELECT user_id, count(*) AS rating_count, CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS user_rank
FROM f GROUP BY user_id
