WITH offered AS (
  SELECT municipality, 'zone' AS facet, zone AS value FROM detail
  UNION
  SELECT municipality, 'neighborhood', neighborhood FROM detail)
SELECT municipality, facet, row_number() OVER (PARTITION BY municipality, facet ORDER BY value) AS position, value
FROM (SELECT * FROM offered WHERE municipality <> '' UNION SELECT NULL, facet, value FROM offered)
WHERE value <> ''
