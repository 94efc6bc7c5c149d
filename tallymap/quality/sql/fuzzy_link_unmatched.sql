SELECT municipality_key, place_key, suggested_key, distance, coalesce(n_nearest, 0) AS n_nearest, votes
FROM unmatched LEFT JOIN closest USING (municipality_key, place_key)
