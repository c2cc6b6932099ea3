-- Movie dimension keyed in ascending movie id order.
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS BIGINT) AS movie_key, movie_id, title, genres
FROM (SELECT DISTINCT ON (movie_id) movie_id, title, genres FROM movies)
