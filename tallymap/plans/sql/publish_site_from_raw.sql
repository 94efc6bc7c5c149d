WITH documents AS (
  SELECT municipality, place_name, coalesce(neighborhood, '') AS neighborhood, coalesce(zone, '') AS zone,
         count(DISTINCT section) AS n_sections, count(DISTINCT (section, year, office, candidate)) AS n_tuples,
         total(votes) AS votes
  FROM linked JOIN numbered_places USING (place_id)
  WHERE section IS NOT NULL AND municipality IS NOT NULL AND place_name IS NOT NULL
  GROUP BY ALL)
SELECT i // 200 + 1 AS shard, CAST(i % 200 + 1 AS INTEGER) AS place_pos, strip(municipality) AS m,
       strip(place_name) AS n, strip(neighborhood) AS b, strip(zone) AS z, n_sections, n_tuples, votes
FROM (SELECT *, row_number() OVER (ORDER BY municipality, place_name, neighborhood, zone) - 1 AS i FROM documents)
