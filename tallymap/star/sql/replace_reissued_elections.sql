WITH before AS (
  SELECT year, municipality_key, count(*) AS n, total(votes) AS votes
  FROM stored_votes LEFT JOIN keyed_places USING (place_id) GROUP BY ALL),
reissued AS (
  SELECT year, municipality_key, count(*) AS n, total(votes) AS votes
  FROM arrivals WHERE place_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.year, r.year) AS year, coalesce(b.municipality_key, r.municipality_key) AS municipality_key,
       CASE WHEN r.n IS NULL THEN 'kept' WHEN b.n IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(b.n, 0) AS old_rows, coalesce(r.n, b.n) AS vote_rows, coalesce(r.votes, b.votes) AS votes
FROM before b
FULL JOIN reissued r ON b.year IS NOT DISTINCT FROM r.year AND b.municipality_key = r.municipality_key
