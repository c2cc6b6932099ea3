-- The stored population table: renamed columns, ids in file order, blank footnotes.
WITH stored AS (
    SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS id, region_code AS region_country_area,
           region_name AS population_density_surface_area, year, series, value,
           coalesce(footnotes, '') AS footnotes, source
    FROM population_rows
)
SELECT * FROM stored
