SELECT selection_id, total(r.votes) AS votes, count(r.place_id) AS vote_rows, count(DISTINCT r.place_id) AS n_places
FROM selections LEFT JOIN selected r USING (selection_id)
GROUP BY ALL
