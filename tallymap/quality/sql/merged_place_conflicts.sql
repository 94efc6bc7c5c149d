WITH addressed AS (SELECT *, nullif(match_key(address), '') AS address_key FROM listed)
SELECT municipality_key, place_key, count(*) AS n_rows, count(DISTINCT address_key) AS n_addresses,
       count(DISTINCT zone) AS n_zones, max(in_file) > 1 AS same_file
FROM (SELECT *, count(DISTINCT address_key) OVER (PARTITION BY municipality_key, place_key, source_file) AS in_file
      FROM addressed)
GROUP BY ALL
HAVING n_addresses > 1 OR n_zones > 1
