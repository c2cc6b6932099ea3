-- Best-rated movies with at least 50 ratings, by mean rounded to 2 places.
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
SELECT movie_id, any_value(title) AS title,
       CAST(round(CAST(avg(rating) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating, count(*) AS rating_count
FROM f GROUP BY movie_id HAVING count(*) >= 50
ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 10
