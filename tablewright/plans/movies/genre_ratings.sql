-- Mean and count per genre; a rating counts once per listed genre.
WITH f AS (SELECT r.*, m.title, m.genres, make_timestamp(r.rated_ts * 1000000) AS rated_at FROM (SELECT DISTINCT * FROM movie_ratings) r JOIN movies m ON m.movie_id = r.movie_id)
, g AS (SELECT unnest(string_split(genres, '|')) AS genre, rating FROM f)
SELECT genre, CAST(round(CAST(avg(rating) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_rating, count(*) AS rating_count
FROM g GROUP BY genre
