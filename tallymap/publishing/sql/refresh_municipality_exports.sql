WITH before AS (
  SELECT municipality_key, year, to_json((place_id, section, year, office, candidate)) AS entry, total(votes) AS votes
  FROM entries GROUP BY ALL),
reissued AS (
  SELECT municipality_key, year, to_json((place_id, section, year, office, candidate)) AS entry, total(votes) AS votes
  FROM arrivals WHERE place_id IS NOT NULL AND year = 2020 GROUP BY ALL),
afterwards AS (
  SELECT * FROM reissued
  UNION ALL
  SELECT * FROM before
  WHERE year IS DISTINCT FROM 2020 OR municipality_key NOT IN (SELECT municipality_key FROM reissued))
SELECT municipality_key, count(*) FILTER (b.votes IS NULL) AS n_added, count(*) FILTER (a.votes IS NULL) AS n_removed,
       count(*) FILTER (a.votes <> b.votes) AS n_changed, bool_or(a.votes IS DISTINCT FROM b.votes) AS rewritten
FROM before b FULL JOIN afterwards a USING (municipality_key, entry)
WHERE municipality_key <> ''
GROUP BY ALL
