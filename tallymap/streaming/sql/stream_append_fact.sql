SELECT source_file, count(place_id) AS fact_rows, count(DISTINCT place_id) AS n_places, total(matched) AS fact_votes,
       count(*) - count(place_id) AS quarantined_rows, total(votes) - total(matched) AS quarantined_votes
FROM (SELECT *, CASE WHEN place_id IS NOT NULL THEN votes END AS matched FROM arrivals)
GROUP BY source_file
