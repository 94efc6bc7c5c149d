SELECT municipality_key, year, round, strip(office) AS office, strip(candidate) AS candidate,
       count(*) AS vote_rows, total(votes) AS votes
FROM linked
GROUP BY ALL
