SELECT row_number() OVER (ORDER BY votes DESC, municipality_key, place_key) AS position, *,
       municipality_key IN (SELECT municipality_key FROM listed) AS municipality_known
FROM (SELECT municipality_key, place_key, count(*) AS vote_rows, total(votes) AS votes,
             min(year) AS first_year, max(year) AS last_year
      FROM delivered ANTI JOIN listed USING (municipality_key, place_key)
      GROUP BY ALL)
