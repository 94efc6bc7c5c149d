WITH sites AS (
  SELECT *, [match_key(address), match_key(neighborhood)] AS site,
         row_number() OVER (ORDER BY source_file, line_no) AS i
  FROM listed),
changes AS (
  SELECT *, site IS DISTINCT FROM lag(site) OVER (PARTITION BY municipality_key, place_key ORDER BY i) AS is_new
  FROM sites),
versioned AS (
  SELECT *, CAST(count_if(is_new) OVER (PARTITION BY municipality_key, place_key ORDER BY i) AS INTEGER) AS version
  FROM changes)
SELECT municipality_key, place_key, version, address, neighborhood, source_file AS from_file,
       lead(source_file) OVER (PARTITION BY municipality_key, place_key ORDER BY version) AS until_file, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY municipality_key, place_key, version) AS n_rows FROM versioned)
WHERE is_new
