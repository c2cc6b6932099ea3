-- Deleted and remaining rows for year '2015' and series containing 'males'.
WITH stored AS (
    SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS id, region_code AS region_country_area,
           region_name AS population_density_surface_area, year, series, value,
           coalesce(footnotes, '') AS footnotes, source
    FROM population_rows
)
SELECT count(*) FILTER (WHERE coalesce(year = '2015' AND series ILIKE '%males%', false)) AS deleted_count,
       count(*) FILTER (WHERE NOT coalesce(year = '2015' AND series ILIKE '%males%', false)) AS remaining_count
FROM stored
