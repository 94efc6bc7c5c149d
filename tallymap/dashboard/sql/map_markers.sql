SELECT selection_id, place_id, latitude, longitude,
       concat(strip(place_name), chr(10), strip(neighborhood), ' - ', strip(municipality)) AS label
FROM (SELECT DISTINCT selection_id, place_id FROM selected)
JOIN stored_places USING (place_id)
WHERE latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
