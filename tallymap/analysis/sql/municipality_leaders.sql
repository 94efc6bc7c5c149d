SELECT municipality_key, year, round, office, numbers[1] AS leader_number, sums[1] AS leader_votes,
       numbers[2] AS second_number, all_votes AS valid_votes, sums[1] / all_votes AS share,
       sums[1] - coalesce(sums[2], 0) AS margin
FROM (SELECT municipality_key, year, round, office, total(votes) AS all_votes, list(votes ORDER BY votes DESC) AS sums,
             list(candidate_number ORDER BY votes DESC, candidate_number) AS numbers
      FROM (SELECT municipality_key, year, round, office, candidate_number, total(votes) AS votes
            FROM valid_votes JOIN keyed_places USING (place_id) GROUP BY ALL)
      GROUP BY ALL)
