SELECT selection_id, place_id, municipality, zone, neighborhood, section, year, office, candidate, total(votes) AS votes
FROM selected
GROUP BY ALL
