-- Per-class 70/10/20 split of accepted images in seeded md5 order.
WITH classes AS (
    SELECT list_sort(list(DISTINCT split_part(path, '/', 2))) AS names FROM image_samples
), routed AS (
    SELECT i.*, CAST(list_position(c.names, split_part(i.path, '/', 2)) - 1 AS INTEGER) AS class_label,
           CASE WHEN lower(regexp_extract(i.path, '\.([^./]+)$', 1)) NOT IN ('jpg', 'jpeg', 'png', 'webp') THEN 'bad_type'
                WHEN NOT coalesce(i.height > 0 AND i.width > 0 AND i.n_channels > 0 AND i.pixels IS NOT NULL
                                  AND octet_length(i.pixels) = i.height * i.width * i.n_channels, false)
                THEN 'decode_failed' END AS reason
    FROM image_samples i, classes c
)
, ordered AS (
    SELECT image_id, class_name,
           row_number() OVER (PARTITION BY class_name
                              ORDER BY CAST(('0x' || substr(md5(CAST(image_id AS VARCHAR) || ':42'), 1, 8)) AS BIGINT), image_id) AS pos,
           count(*) OVER (PARTITION BY class_name) AS n
    FROM routed WHERE reason IS NULL
)
SELECT image_id, class_name,
       CASE WHEN pos <= floor(n * 0.7 + 0.5) THEN 'train'
            WHEN pos <= floor(n * 0.7 + 0.5) + floor(n * 0.1 + 0.5) THEN 'validation'
            ELSE 'test' END AS split
FROM ordered
