-- Rating count and rounded mean per calendar month (UTC).
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
SELECT CAST(year(rated_at) AS INTEGER) AS rating_year, CAST(month(rated_at) AS INTEGER) AS rating_month,
       count(*) AS rating_count, CAST(round(CAST(avg(rating) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating
FROM f GROUP BY 1, 2
