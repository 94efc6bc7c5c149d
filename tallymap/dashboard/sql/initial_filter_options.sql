SELECT 'year' AS facet, row_number() OVER (ORDER BY year DESC) AS position, CAST(year AS VARCHAR) AS value
FROM detail WHERE year <> 0 GROUP BY year
UNION ALL
SELECT 'municipality', row_number() OVER (ORDER BY municipality), municipality
FROM detail WHERE municipality <> '' GROUP BY municipality
UNION ALL
SELECT 'office', row_number() OVER (ORDER BY office), office
FROM detail WHERE office <> '' GROUP BY office
