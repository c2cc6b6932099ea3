-- Titles without their year, and whether another movie has the same one.
WITH t AS (SELECT movie_id, trim(regexp_replace(regexp_replace(title, '\([0-9]{4}\)[ \t\r\n]*\z', ''), '[ \t\r\n]+', ' ', 'g')) AS clean_title,
                  TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[ \t\r\n]*\z', 1) AS INT) AS year FROM movies)
SELECT movie_id, clean_title, year,
       EXISTS (SELECT 1 FROM t o WHERE o.movie_id <> t.movie_id AND lower(o.clean_title) = lower(t.clean_title)) AS title_shared,
       EXISTS (SELECT 1 FROM t o WHERE o.movie_id <> t.movie_id AND lower(o.clean_title) = lower(t.clean_title)
               AND o.year IS NOT DISTINCT FROM t.year) AS same_year_shared
FROM t
