WITH corrections AS (
  SELECT municipality_key, place_key, place_key AS suggested_key, 0 AS distance FROM numbered_places
  UNION ALL
  SELECT municipality_key, place_key, suggested_key, distance FROM closest WHERE n_nearest = 1),
judged AS (
  SELECT *, coalesce(votes >= 0 AND year + round + section + candidate_number + length(office) IS NOT NULL, false) AS ok
  FROM delivered LEFT JOIN corrections USING (municipality_key, place_key))
SELECT source_file, line_no, CASE WHEN distance IS NOT NULL THEN municipality_key END AS municipality_key,
       suggested_key AS place_key, distance,
       CASE WHEN NOT ok THEN 'invalid' WHEN distance IS NULL THEN 'unlinked'
            WHEN row_number() OVER vote = 1 THEN 'loaded' ELSE 'superseded' END AS fate,
       votes
FROM judged j
WINDOW vote AS (
  PARTITION BY ok, j.municipality_key, suggested_key, year, round, section, match_key(office), candidate_number
  ORDER BY counted_at DESC NULLS LAST, source_file DESC, line_no DESC)
