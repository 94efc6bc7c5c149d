WITH town AS (SELECT * FROM detail WHERE municipality = 'PORTO ZAVELÚ'),
contest AS (SELECT * FROM town WHERE year = 2018 AND office = 'DEPUTADO ESTADUAL'),
matched AS (SELECT * FROM contest WHERE zone = '9'),
offered(part, number, value) AS (
  SELECT 'year', -year, CAST(year AS VARCHAR) FROM detail WHERE year <> 0
  UNION SELECT 'municipality', NULL, municipality FROM detail
  UNION SELECT 'office', NULL, office FROM detail
  UNION SELECT 'zone', NULL, zone FROM town
  UNION SELECT 'neighborhood', NULL, neighborhood FROM town
  UNION SELECT 'section', section, CAST(section AS VARCHAR) FROM town WHERE zone = '9'
  UNION SELECT 'candidate', NULL, candidate FROM contest),
markers AS (
  SELECT row_number() OVER (
           ORDER BY p.municipality, p.place_name NULLS LAST, coalesce(p.neighborhood, ''), p.zone, place_id
         ) AS position, m.*
  FROM (SELECT place_id, latitude, longitude, concat(place_name, chr(10), neighborhood, ' - ', municipality) AS value,
               total(votes) AS votes
        FROM matched WHERE unless_nan(latitude) <> 0 AND unless_nan(longitude) <> 0 GROUP BY ALL) m
  JOIN stored_places p USING (place_id))
SELECT part, position, value, year, office, candidate, place_id, latitude, longitude, zoom, votes
FROM (
  SELECT part, row_number() OVER (PARTITION BY part ORDER BY number, value) AS position, value
  FROM offered WHERE value <> ''
  UNION ALL BY NAME
  SELECT 'result' AS part, row_number() OVER (ORDER BY votes DESC, year, office, candidate NULLS LAST) AS position, *
  FROM (SELECT year, office, candidate, total(votes) AS votes FROM matched GROUP BY ALL)
  UNION ALL BY NAME
  SELECT 'total' AS part, 1 AS position, total(votes) AS votes FROM matched
  UNION ALL BY NAME
  SELECT 'marker' AS part, * FROM markers
  UNION ALL BY NAME
  SELECT 'focus' AS part, 12 AS zoom, * FROM markers WHERE position = 1)
