SELECT selection_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY votes DESC, year, office, candidate) AS position,
       year, office, candidate, votes
FROM (SELECT selection_id, year, office, candidate, total(votes) AS votes FROM selected GROUP BY ALL)
