SELECT year, count(DISTINCT place_id) AS n_places, count(*) AS vote_rows, total(votes) AS votes
FROM linked
GROUP BY year
