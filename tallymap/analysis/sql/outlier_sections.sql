WITH counted AS (
  SELECT *, sum(votes) OVER (PARTITION BY municipality_key, year, round, office, candidate_number) AS overall
  FROM valid_votes JOIN keyed_places USING (place_id)),
leaders AS (
  SELECT municipality_key, year, round, office,
         first(candidate_number ORDER BY overall DESC, candidate_number) AS leader_number
  FROM counted GROUP BY ALL)
SELECT *, avg(share) OVER contest AS mean_share,
       abs(share - avg(share) OVER contest) > 0.000001 + 3.5 * stddev_pop(share) OVER contest AS is_outlier
FROM (SELECT municipality_key, year, round, office, place_id, section, leader_number,
             coalesce(sum(votes) FILTER (candidate_number = leader_number), 0) / sum(votes) AS share
      FROM counted JOIN leaders USING (municipality_key, year, round, office)
      GROUP BY ALL)
WINDOW contest AS (PARTITION BY municipality_key, year, round, office)
