SELECT place_id, CAST(p.place_id IS NOT NULL AS BIGINT) AS place_rows, coalesce(vote_rows, 0) AS vote_rows,
       CASE WHEN p.place_id IS NULL THEN 'missing_place' ELSE 'ok' END AS status,
       CASE WHEN has_point THEN longitude END AS geom_x, CASE WHEN has_point THEN latitude END AS geom_y,
       CASE WHEN has_point THEN 4326 END AS srid
FROM (SELECT *, NOT isnan(latitude) AND NOT isnan(longitude) AS has_point FROM stored_places) p
FULL JOIN (SELECT place_id, count(*) AS vote_rows FROM stored_votes GROUP BY ALL) USING (place_id)
