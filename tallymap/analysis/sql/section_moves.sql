WITH homes AS (
  SELECT municipality_key, zone, section, year, first(place_id ORDER BY n DESC, place_id) AS place_id
  FROM (SELECT municipality_key, zone, section, year, place_id, count(*) AS n
        FROM stored_votes JOIN keyed_places USING (place_id)
        WHERE zone IS NOT NULL AND section IS NOT NULL AND year <> 0
        GROUP BY ALL)
  GROUP BY ALL)
SELECT municipality_key, zone, section, year, lag(year) OVER history AS previous_year,
       lag(place_id) OVER history AS from_place_id, place_id AS to_place_id
FROM homes
WINDOW history AS (PARTITION BY municipality_key, zone, section ORDER BY year)
QUALIFY from_place_id <> to_place_id
