-- Alphabetical 0-based codes of genre and developer names ('nan' for NULL).
SELECT 'primary_genre' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT coalesce(primary_genre, 'nan') AS value FROM games)
UNION ALL
SELECT 'developer', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
FROM (SELECT DISTINCT coalesce(developer, 'nan') AS value FROM games)
