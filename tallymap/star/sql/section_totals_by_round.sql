SELECT *, CAST(sum(votes) OVER (PARTITION BY place_id, year, section, office, candidate) AS BIGINT) AS merged_votes
FROM (SELECT place_id, year, round, section, office, candidate_number, candidate, count(*) AS vote_rows,
             CAST(sum(votes) AS BIGINT) AS votes
      FROM stored_votes GROUP BY ALL)
