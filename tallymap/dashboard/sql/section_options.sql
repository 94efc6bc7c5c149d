SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY d.section) AS position, d.section
FROM detail d
JOIN selections s
  ON s.municipality IN ('TODOS', d.municipality) AND s.zone IN ('TODOS', d.zone)
 AND s.neighborhood IN ('TODOS', d.neighborhood)
WHERE d.section IS NOT NULL
GROUP BY selection_id, d.section
