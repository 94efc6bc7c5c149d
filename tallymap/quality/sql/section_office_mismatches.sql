SELECT place_id, year, round, section, count(*) AS n_offices,
       first(office ORDER BY votes, office) AS min_office, min(votes) AS min_votes,
       first(office ORDER BY votes DESC, office) AS max_office, max(votes) AS max_votes
FROM (SELECT place_id, year, round, section, strip(office) AS office, total(votes) AS votes
      FROM stored_votes
      WHERE year IS NOT NULL AND round IS NOT NULL AND section IS NOT NULL AND office IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
HAVING min_votes <> max_votes
