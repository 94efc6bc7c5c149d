WITH RECURSIVE named AS (
  SELECT municipality_key, place_key, nullif(match_key(address), '') AS address_key, latitude, longitude,
         abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0 AS is_located
  FROM listed
  WHERE municipality_key <> '' AND place_key <> ''),
steps AS (
  SELECT DISTINCT municipality_key, a.place_key AS reached, b.place_key AS onward
  FROM named a JOIN named b USING (municipality_key)
  WHERE a.address_key = b.address_key OR (a.is_located AND b.is_located AND metres_between(a, b) <= 50)),
reach AS (
  SELECT municipality_key, place_key, place_key AS reached FROM named
  UNION
  SELECT municipality_key, place_key, onward FROM reach JOIN steps USING (municipality_key, reached))
SELECT municipality_key, place_key, min(reached) AS cluster_key, count(*) AS cluster_size
FROM reach
GROUP BY ALL
