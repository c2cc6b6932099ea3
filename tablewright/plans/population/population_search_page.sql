-- Page 2 offset 10 of rows matching region '1', year '2020', series 'POPULATION'.
WITH stored AS (
    SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS id, region_code AS region_country_area,
           region_name AS population_density_surface_area, year, series, value,
           coalesce(footnotes, '') AS footnotes, source
    FROM population_rows
)
SELECT * FROM stored
WHERE region_country_area ILIKE '%1%' AND year = '2020' AND series ILIKE '%POPULATION%'
ORDER BY id LIMIT 50 OFFSET 10
