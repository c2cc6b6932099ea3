-- Rows written per star-schema table and per fact year partition.
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
SELECT 'dim_movie' AS output_name, count(*) AS rows_written FROM (SELECT DISTINCT movie_id FROM movies)
UNION ALL SELECT 'dim_user', count(*) FROM (SELECT DISTINCT user_id FROM movie_ratings)
UNION ALL SELECT 'fact_ratings', count(*) FROM f
UNION ALL SELECT 'fact_ratings/rating_year=' || CAST(year(rated_at) AS VARCHAR), count(*) FROM f GROUP BY year(rated_at)
