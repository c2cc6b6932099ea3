-- At most 1000 accepted images per class, the smallest ids.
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
SELECT image_id, class_name FROM (
    SELECT image_id, class_name, row_number() OVER (PARTITION BY class_name ORDER BY image_id) AS rn
    FROM routed WHERE reason IS NULL
) WHERE rn <= 1000
