WITH centres AS (
  SELECT municipality_key, median(latitude) AS latitude, median(longitude) AS longitude
  FROM located WHERE municipality_key <> '' GROUP BY ALL),
distances AS (
  SELECT place_id, municipality_key, metres_between(p, c) AS distance_m
  FROM located p JOIN centres c USING (municipality_key))
SELECT place_id, municipality_key, 'far' AS fault, distance_m
FROM distances
QUALIFY distance_m > 25000 AND distance_m > 5 * median(distance_m) OVER (PARTITION BY municipality_key)
UNION ALL
SELECT place_id, municipality_key,
       CASE WHEN coalesce(isnan(latitude) OR isnan(longitude), true) THEN 'missing'
            WHEN latitude = 0 OR longitude = 0 THEN 'zero'
            ELSE 'out_of_range' END,
       NULL
FROM keyed_places ANTI JOIN located USING (place_id)
