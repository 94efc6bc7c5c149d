WITH kept AS (
  SELECT * REPLACE (coalesce(neighborhood, '') AS neighborhood, coalesce(zone, '') AS zone)
  FROM entries
  WHERE municipality IS NOT NULL AND place_name IS NOT NULL AND section IS NOT NULL)
SELECT i // 200 + 1 AS shard, CAST(i % 200 + 1 AS INTEGER) AS place_pos,
       strip(municipality) AS m, strip(place_name) AS n, strip(neighborhood) AS b, strip(zone) AS z,
       first_value(finite(latitude)) OVER (PARTITION BY i ORDER BY place_id) AS lat,
       first_value(finite(longitude)) OVER (PARTITION BY i ORDER BY place_id) AS lng,
       CAST(dense_rank() OVER (PARTITION BY i ORDER BY section) AS INTEGER) AS section_pos,
       CAST(section AS VARCHAR) AS sec, year, strip(office) AS office, strip(candidate) AS candidate, votes
FROM (SELECT *, dense_rank() OVER (ORDER BY municipality, place_name, neighborhood, zone) - 1 AS i FROM kept)
