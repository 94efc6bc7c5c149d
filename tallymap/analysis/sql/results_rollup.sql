SELECT 'zone' AS level, municipality, zone, NULL AS neighborhood, year, office, candidate, total(votes) AS votes,
       count(DISTINCT place_id) AS n_places
FROM detail GROUP BY ALL
UNION ALL
SELECT 'neighborhood', municipality, NULL, neighborhood, year, office, candidate, total(votes), count(DISTINCT place_id)
FROM detail GROUP BY ALL
UNION ALL
SELECT 'municipality', municipality, NULL, NULL, year, office, candidate, total(votes), count(DISTINCT place_id)
FROM detail GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, NULL, year, office, candidate, total(votes), count(DISTINCT place_id)
FROM detail GROUP BY ALL
