WITH seen AS (
  SELECT selection_id, d.*, s.municipality IN ('TODOS', d.municipality) AS in_municipality,
         s.zone IN ('TODOS', d.zone) AND s.neighborhood IN ('TODOS', d.neighborhood) AS in_area,
         s.year IN ('TODOS', CAST(d.year AS VARCHAR)) AND s.office IN ('TODOS', d.office) AS in_contest
  FROM detail d
  JOIN selections s
    ON s.year = CAST(d.year AS VARCHAR) OR s.office = d.office OR s.municipality IN ('TODOS', d.municipality))
SELECT selection_id, facet, value
FROM (UNPIVOT selections ON year, municipality, zone, neighborhood, office, section, candidate
      INTO NAME facet VALUE value)
WHERE value <> 'TODOS'
EXCEPT SELECT selection_id, 'year', CAST(year AS VARCHAR) FROM seen WHERE year <> 0
EXCEPT SELECT selection_id, 'municipality', municipality FROM seen WHERE municipality <> ''
EXCEPT SELECT selection_id, 'office', office FROM seen WHERE office <> ''
EXCEPT SELECT selection_id, 'zone', zone FROM seen WHERE in_municipality AND zone <> ''
EXCEPT SELECT selection_id, 'neighborhood', neighborhood FROM seen WHERE in_municipality AND neighborhood <> ''
EXCEPT SELECT selection_id, 'section', CAST(section AS VARCHAR) FROM seen WHERE in_municipality AND in_area
EXCEPT SELECT selection_id, 'candidate', candidate FROM seen WHERE in_municipality AND in_contest AND candidate <> ''
