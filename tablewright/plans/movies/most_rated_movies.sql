-- Movies with the most ratings.
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
SELECT movie_id, any_value(title) AS title, count(*) AS rating_count
FROM f GROUP BY movie_id ORDER BY rating_count DESC, movie_id LIMIT 10
