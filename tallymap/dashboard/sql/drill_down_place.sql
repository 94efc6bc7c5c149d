SELECT selection_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY votes DESC, year, office, candidate) AS position,
       place_name, year, office, candidate, votes, CAST(sum(votes) OVER (PARTITION BY selection_id) AS BIGINT) AS total
FROM (SELECT selection_id, place_name, d.year, d.office, d.candidate, total(votes) AS votes
      FROM detail d JOIN active_selections s USING (place_id)
      WHERE s.section IN ('TODOS', CAST(d.section AS VARCHAR)) AND s.year IN ('TODOS', CAST(d.year AS VARCHAR))
        AND s.office IN ('TODOS', d.office) AND s.candidate IN ('TODOS', d.candidate)
      GROUP BY ALL)
