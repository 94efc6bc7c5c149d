WITH donors AS (
  SELECT *, nullif(match_key(neighborhood), '') AS area FROM located WHERE municipality_key <> ''),
neighborhoods AS (
  SELECT municipality_key, area, median(latitude) AS latitude, median(longitude) AS longitude FROM donors GROUP BY ALL),
municipalities AS (
  SELECT municipality_key, median(latitude) AS latitude, median(longitude) AS longitude FROM donors GROUP BY ALL)
SELECT p.place_id, coalesce(o.latitude, n.latitude, m.latitude) AS latitude,
       coalesce(o.longitude, n.longitude, m.longitude) AS longitude,
       CASE WHEN o.latitude IS NOT NULL THEN 'own' WHEN n.latitude IS NOT NULL THEN 'neighborhood'
            WHEN m.latitude IS NOT NULL THEN 'municipality' ELSE 'none' END AS origin
FROM keyed_places p
LEFT JOIN located o ON o.place_id = p.place_id
LEFT JOIN neighborhoods n ON n.municipality_key = p.municipality_key AND n.area = match_key(p.neighborhood)
LEFT JOIN municipalities m ON m.municipality_key = p.municipality_key
