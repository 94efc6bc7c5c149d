SELECT place_id, year, round, office,
       CAST(row_number() OVER (contest ORDER BY votes DESC, candidate_number) AS INTEGER) AS position,
       candidate_number, candidate, votes, votes / sum(votes) OVER contest AS share
FROM (SELECT place_id, year, round, office, candidate_number, min(nullif(candidate, '')) AS candidate,
             total(votes) AS votes
      FROM valid_votes GROUP BY ALL)
WINDOW contest AS (PARTITION BY place_id, year, round, office)
QUALIFY position <= 3
