SELECT year, strip(office) AS office, strip(candidate) AS candidate, total(matched) AS linked_votes,
       total(fixed) AS recoverable_votes, total(votes) - total(matched) - total(fixed) AS lost_votes
FROM (SELECT v.*, CASE WHEN place_id IS NOT NULL THEN v.votes END AS matched,
             CASE WHEN n_nearest = 1 THEN v.votes END AS fixed
      FROM delivered v
      LEFT JOIN numbered_places USING (municipality_key, place_key)
      LEFT JOIN closest USING (municipality_key, place_key))
GROUP BY ALL
