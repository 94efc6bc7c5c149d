SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY d.candidate) AS position, d.candidate
FROM detail d
JOIN selections s
  ON s.municipality IN ('TODOS', d.municipality) AND s.year IN ('TODOS', CAST(d.year AS VARCHAR))
 AND s.office IN ('TODOS', d.office)
WHERE d.candidate <> ''
GROUP BY selection_id, d.candidate
