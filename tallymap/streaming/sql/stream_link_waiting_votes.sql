SELECT municipality_key, place_key,
       CASE WHEN place_id IS NULL THEN 'waiting' WHEN v.vote_rows IS NULL THEN 'unused' ELSE 'linked' END AS status,
       place_name, address, coalesce(v.vote_rows, 0) AS vote_rows, coalesce(v.votes, 0) AS votes
FROM numbered_places
FULL JOIN (SELECT municipality_key, place_key, count(*) AS vote_rows, total(votes) AS votes
           FROM delivered GROUP BY ALL) v USING (municipality_key, place_key)
