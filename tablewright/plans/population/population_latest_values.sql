WITH cleaned AS (
  SELECT *, replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',', '') AS plain,
    try_cast(nullif(regexp_extract(source, '([0-9]{4}) revision', 1), '') AS INTEGER) AS revision
  FROM population_rows
),
numbers AS (SELECT * FROM cleaned WHERE regexp_full_match(plain, '-?[0-9]+(\.[0-9]+)?')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_code, year, series ORDER BY revision DESC NULLS LAST, row_id DESC) AS choice,
    count(DISTINCT revision) OVER (PARTITION BY region_code, year, series) AS revisions
  FROM numbers
)
SELECT region_code, year, series, plain::DOUBLE AS value, revision, revisions FROM ranked WHERE choice = 1
