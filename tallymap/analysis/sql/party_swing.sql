WITH shares AS (
  SELECT * EXCLUDE (votes), votes / sum(votes) OVER (PARTITION BY municipality_key, office_key, year) AS share
  FROM (SELECT municipality_key, match_key(office) AS office_key, year, party, total(votes) AS votes
        FROM valid_votes JOIN keyed_places USING (place_id) WHERE round = 1 GROUP BY ALL)),
pairs AS (
  SELECT municipality_key, office_key, a.year, max(b.year) AS previous_year
  FROM shares a JOIN shares b USING (municipality_key, office_key)
  WHERE b.year < a.year
  GROUP BY ALL)
SELECT *, share - previous_share AS swing
FROM (SELECT municipality_key, office_key, p.year, party, previous_year,
             coalesce(max(s.share) FILTER (s.year = p.year), 0) AS share,
             coalesce(max(s.share) FILTER (s.year = previous_year), 0) AS previous_share
      FROM pairs p JOIN shares s USING (municipality_key, office_key)
      WHERE s.year IN (p.year, previous_year)
      GROUP BY ALL)
