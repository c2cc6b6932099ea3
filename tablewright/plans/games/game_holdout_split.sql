-- Seeded 80/20 split of labelled games by the md5 of id and seed.
SELECT id,
       CASE WHEN CAST(('0x' || substr(md5(CAST(id AS VARCHAR) || ':42'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'validation' ELSE 'train' END AS split
FROM games WHERE average_user_rating IS NOT NULL
