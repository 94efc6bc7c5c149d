SELECT selection_id, p.place_id, latitude, longitude, CASE WHEN s.municipality = 'TODOS' THEN 8 ELSE 12 END AS zoom
FROM (SELECT DISTINCT selection_id, place_id FROM selected)
JOIN stored_places p USING (place_id)
JOIN selections s USING (selection_id)
WHERE latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)
QUALIFY 1 = row_number() OVER (
  PARTITION BY selection_id
  ORDER BY p.municipality, place_name, coalesce(p.neighborhood, ''), coalesce(p.zone, ''), p.place_id)
