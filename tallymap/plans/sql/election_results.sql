SELECT row_number() OVER (ORDER BY votes DESC, year, office, candidate) AS position, *
FROM (SELECT year, strip(office) AS office, strip(candidate) AS candidate, total(votes) AS votes
      FROM linked WHERE year = 2022 GROUP BY ALL)
