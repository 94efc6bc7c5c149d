SELECT * REPLACE (unless_nan(latitude) AS latitude, unless_nan(longitude) AS longitude), false AS is_new
FROM stored_places
UNION ALL
SELECT (SELECT coalesce(max(place_id), 0) FROM stored_places) + row_number() OVER (ORDER BY place_id),
       place_name, zone, municipality, address, neighborhood, latitude, longitude, true
FROM numbered_places ANTI JOIN keyed_places USING (municipality_key, place_key)
