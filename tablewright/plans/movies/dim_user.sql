-- User dimension keyed in ascending user id order.
SELECT CAST(row_number() OVER (ORDER BY user_id) AS BIGINT) AS user_key, user_id
FROM (SELECT DISTINCT user_id FROM movie_ratings)
