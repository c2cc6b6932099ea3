-- Distinct ratings of known movies with surrogate keys and UTC date parts.
WITH dm AS (SELECT row_number() OVER (ORDER BY movie_id) AS movie_key, movie_id, title, genres FROM movies),
du AS (SELECT row_number() OVER (ORDER BY user_id) AS user_key, user_id FROM (SELECT DISTINCT user_id FROM movie_ratings)),
r AS (SELECT DISTINCT * FROM movie_ratings)
SELECT CAST(du.user_key AS BIGINT) AS user_key, CAST(dm.movie_key AS BIGINT) AS movie_key, r.user_id, r.movie_id, r.rating,
       make_timestamp(r.rated_ts * 1000000) AS rated_at,
       CAST(make_timestamp(r.rated_ts * 1000000) AS DATE) AS rating_date,
       CAST(month(make_timestamp(r.rated_ts * 1000000)) AS INTEGER) AS rating_month,
       CAST(year(make_timestamp(r.rated_ts * 1000000)) AS INTEGER) AS rating_year,
       dm.title, dm.genres
FROM r JOIN dm ON dm.movie_id = r.movie_id JOIN du ON du.user_id = r.user_id
