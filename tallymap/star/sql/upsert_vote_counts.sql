WITH before AS (
  SELECT *, to_json((place_id, year, round, section, match_key(office), candidate_number)) AS vote FROM stored_votes),
latest AS (
  SELECT place_id, year, round, section, office, candidate_number, candidate, votes,
         to_json((place_id, year, round, section, match_key(office), candidate_number)) AS vote
  FROM arrivals
  WHERE place_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vote ORDER BY counted_at DESC NULLS LAST, source_file DESC, line_no DESC) = 1)
SELECT * EXCLUDE (vote), CASE WHEN vote IN (SELECT vote FROM before) THEN 'updated' ELSE 'inserted' END AS action
FROM latest
UNION ALL
SELECT * EXCLUDE (vote), 'kept' FROM before ANTI JOIN latest USING (vote)
